"""Recommendations for restocking, pricing and source data fixes, derived from sales metrics.

Each recommendation has a ``subject``, an ``evidence`` score that ranks it within its topic, and
the ``advice`` text, written in Spanish to match the reports.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_text, zero_if_null, percentage
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.ordering import running_count
from tillhouse.operators.validation import split_reasons
from tillhouse.sales import rules
from tillhouse.sales.metrics import PRICE_CAP, top_products
from tillhouse.sales.models import HORIZON_DAYS, product_periods
from tillhouse.sales.quality import find_price_outliers
from tillhouse.scratch import materialize

# A count is significant if it is more than this many standard deviations above its expected value.
SIGNIFICANCE_THRESHOLD = 3

REMEDIES = {
    rules.CORRUPT_RECORD: "revisar el separador y el cierre de los ficheros",
    rules.DATE_UNREADABLE: "exportar las fechas como yyyy-MM-dd",
    rules.DATE_OUT_OF_RANGE: "comprobar el reloj de las cajas",
    rules.CUSTOMER_MISSING: "hacer obligatorio el cliente en la caja",
    rules.CUSTOMER_MALFORMED: "estandarizar los códigos de cliente y reprocesar la cuarentena",
    rules.PRODUCT_MISSING: "hacer obligatorio el producto en la caja",
    rules.PRODUCT_MALFORMED: "estandarizar los códigos de producto y reprocesar la cuarentena",
    rules.UNITS_UNREADABLE: "exportar las unidades como número con punto decimal",
    rules.UNITS_NEGATIVE: "enviar las devoluciones por un canal aparte",
    rules.UNITS_ZERO: "no exportar las líneas anuladas",
    rules.UNITS_OUT_OF_RANGE: "confirmar los pedidos al por mayor o subir el límite",
    rules.PRICE_UNREADABLE: "exportar el precio sin moneda ni separador de miles",
    rules.PRICE_NEGATIVE: "enviar los descuentos por un canal aparte",
    rules.PRICE_OUT_OF_RANGE: "comprobar la posición del decimal",
}


def build_recommendations(
    sales: DataFrame, validated: DataFrame, cap: float = PRICE_CAP
) -> DataFrame:
    """Build recommendations from typed ``sales`` and ``validated`` bronze rows, ranked per topic."""
    validation_counts = materialize(
        validated.groupBy("_source_file", "is_valid", "_reason").count()
    )
    advice_by_topic = {
        ("reposicion", "lider"): _top_product_advice(sales),
        ("reposicion", "demanda_al_alza"): _rising_demand_advice(sales),
        ("precios", "precio_anomalo"): _price_outlier_advice(sales),
        ("precios", "sobre_tope"): _price_cap_advice(sales, cap),
        ("fuentes", "motivo"): _rejection_reason_advice(validation_counts),
        ("fuentes", "fichero"): _failing_file_advice(validation_counts),
    }
    recommendations = union_by_name(
        df.select(F.lit(area).alias("area"), F.lit(topic).alias("topic"), "*")
        for (area, topic), df in advice_by_topic.items()
    )
    ranked = running_count(
        materialize(recommendations), ["topic"], [F.desc("evidence"), "subject"], "pos"
    )
    return ranked.select("area", "topic", "pos", "subject", "evidence", "advice")


def _format_advice(
    df: DataFrame,
    subject_col: str,
    evidence: str | Column,
    template: str,
    *format_args: str | Column,
) -> DataFrame:
    return df.select(
        F.col(subject_col).alias("subject"),
        F.coalesce(evidence).cast("double").alias("evidence"),
        F.format_string(template, subject_col, *format_args).alias("advice"),
    )


def _top_product_advice(sales: DataFrame) -> DataFrame:
    template = "Asegurar existencias de %s: puesto %d en ingresos, con %s €."
    revenue_text = money_text(F.col("importe"))
    return _format_advice(
        top_products(sales), "id_producto", "importe", template, "pos", revenue_text
    )


def _rising_demand_advice(sales: DataFrame) -> DataFrame:
    """Flag products with significantly more sales lines in the latest period than the prior one."""

    def sum_for_period(col_name: str, period: int) -> Column:
        return zero_if_null(F.sum(F.when(F.col("period") == period, F.col(col_name))))

    by_product = product_periods(sales).groupBy("id_producto")
    period_totals = by_product.agg(
        sum_for_period("lines", 0).alias("now"),
        sum_for_period("lines", 1).alias("before"),
        F.ceil(sum_for_period("units", 0)).cast("bigint").alias("units"),
    )
    increase = F.col("now") - F.col("before")
    rising_products = period_totals.filter(
        increase > SIGNIFICANCE_THRESHOLD * F.sqrt(F.col("now") + F.col("before"))
    )
    template = f"Reponer %s para al menos %d unidades: de %d a %d líneas en {HORIZON_DAYS} días."
    return _format_advice(
        rising_products, "id_producto", increase, template, "units", "before", "now"
    )


def _price_outlier_advice(sales: DataFrame) -> DataFrame:
    outlier_counts = (
        find_price_outliers(sales).groupBy("id_producto", "mediana").count()
    )
    template = "Revisar el precio de %s: %d líneas muy lejos de su mediana de %.2f €."
    return _format_advice(
        outlier_counts, "id_producto", "count", template, "count", "mediana"
    )


def _price_cap_advice(sales: DataFrame, cap: float) -> DataFrame:
    """Flag products with more than half of their sales lines excluded by the report's price cap."""
    product_counts = sales.groupBy("id_producto").agg(
        F.count_if(F.col("precio_unitario") > cap).alias("over"),
        F.count("*").alias("lines"),
    )
    mostly_over_cap = product_counts.filter(F.col("over") * 2 > F.col("lines"))
    template = f"Revisar el tope para %s: %d de sus %d líneas pasan de {cap} € y no se informan."
    return _format_advice(
        mostly_over_cap, "id_producto", "over", template, "over", "lines"
    )


def _rejection_reason_advice(validation_counts: DataFrame) -> DataFrame:
    reason_counts = (
        validation_counts.filter("NOT is_valid")
        .select(F.explode(split_reasons(F.col("_reason"))).alias("reason"), "count")
        .groupBy("reason")
        .agg(F.sum("count").alias("rows"))
    )
    remedy_map = F.create_map(*map(F.lit, chain.from_iterable(REMEDIES.items())))
    remedy = F.coalesce(remedy_map[F.col("reason")], F.lit("corregirlo en origen"))
    return _format_advice(
        reason_counts, "reason", "rows", "«%s» rechaza %d filas: %s.", "rows", remedy
    )


def _failing_file_advice(validation_counts: DataFrame) -> DataFrame:
    """Flag files whose rejection rate is significantly above, and over twice, the overall rate."""
    count_exprs = [
        F.sum("count").alias("rows"),
        zero_if_null(F.sum(F.when(~F.col("is_valid"), F.col("count")))).alias(
            "rejected"
        ),
    ]
    row_count = F.col("rows")
    rejected_count = F.col("rejected")
    overall_rate = (
        validation_counts.agg(*count_exprs)
        .select(F.try_divide(rejected_count, row_count))
        .scalar()
    )
    expected = row_count * overall_rate
    threshold = F.greatest(
        expected * 2,
        expected + 1 + SIGNIFICANCE_THRESHOLD * F.sqrt(expected * (1 - overall_rate)),
    )
    failing_files = (
        validation_counts.groupBy("_source_file")
        .agg(*count_exprs)
        .filter(rejected_count > threshold)
    )
    template = (
        "Pedir de nuevo %s: %.0f%% de filas rechazadas, frente al %.0f%% habitual."
    )
    rejected_pct = percentage(rejected_count, row_count)
    return _format_advice(
        failing_files,
        "_source_file",
        rejected_count,
        template,
        rejected_pct,
        overall_rate * 100,
    )
