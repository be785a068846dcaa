"""Gold metrics over typed sale lines. Lines with a null measure are counted but add no revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import (
    one_if_zero,
    zero_if_null,
    format_percent,
    percentage,
    ratio,
)
from tillhouse.operators.ordering import running_count, top_n, top_per_group
from tillhouse.sales.schema import AMOUNT_SUM_TYPE, UNITS_SUM_TYPE, amount
from tillhouse.scratch import checkpoint

# Lines priced above the cap stay in silver and the KPIs but are excluded from main report tables.
PRICE_CAP = 150

DAILY_SALES_VIEW = """
SELECT fecha,
       sum(unidades * precio_unitario) AS importe_total,
       count(*) AS lineas,
       count(DISTINCT id_cliente) AS clientes_unicos
FROM {table}
GROUP BY fecha
"""

DAILY_PRODUCT_VIEW = """
SELECT *, CAST(importe AS DOUBLE) / lineas AS ticket_medio
FROM (
    SELECT fecha,
           id_producto,
           coalesce(sum(unidades * precio_unitario), 0) AS importe,
           coalesce(sum(unidades), 0) AS unidades,
           count(*) AS lineas
    FROM {table}
    GROUP BY fecha, id_producto
)
"""


def revenue() -> Column:
    """Return the exact sum of a group's amounts, or zero if it has none."""
    return zero_if_null(F.sum(amount()))


def units_sold() -> Column:
    """Return the sum of a group's units, or zero if it has none."""
    return zero_if_null(F.sum("unidades"))


def average_ticket() -> Column:
    """Return revenue per transaction (one per line), or zero if there are no lines."""
    return zero_if_null(ratio(revenue(), F.count("*")))


def filter_by_price_cap(sales: DataFrame, price_cap: float = PRICE_CAP) -> DataFrame:
    """Keep lines priced up to the cap. Apply to silver, or superseded versions could reappear."""
    return sales.filter(F.col("precio_unitario") <= price_cap)


def _summary_aggregates(revenue_alias: str) -> list[Column]:
    return [
        revenue().alias(revenue_alias),
        units_sold().alias("unidades"),
        F.count("*").alias("transacciones"),
        average_ticket().alias("ticket_medio"),
        F.count_distinct("id_cliente").alias("clientes_unicos"),
        F.count_distinct("id_producto").alias("productos_unicos"),
    ]


def kpis(sales: DataFrame, price_cap: float = PRICE_CAP) -> DataFrame:
    """Return one row of KPIs, with zeros and null dates for an empty table."""
    return sales.agg(
        *_summary_aggregates("ingresos"),
        F.min("fecha").alias("periodo_ini"),
        F.max("fecha").alias("periodo_fin"),
        F.count_if(F.col("precio_unitario") > price_cap).alias("sobre_tope"),
        F.count(amount()).alias("con_importe"),
    )


def monthly_summary(sales: DataFrame) -> DataFrame:
    """Compute revenue, units, lines, average ticket and exact distinct counts per month."""
    return sales.groupBy(month_start(F.col("fecha")).alias("mes")).agg(
        *_summary_aggregates("importe")
    )


def daily_summary(sales: DataFrame) -> DataFrame:
    """Compute revenue, units, lines, average ticket and exact distinct counts per sale date."""
    return sales.groupBy("fecha").agg(*_summary_aggregates("importe"))


def daily_totals(sales: DataFrame) -> DataFrame:
    """Compute daily totals for the gold table. Revenue is null if all of a day's amounts are."""
    return sales.groupBy("fecha").agg(
        F.sum(amount()).alias("importe_total"),
        F.sum("unidades").alias("unidades"),
        F.count("*").alias("lineas"),
    )


def aggregate_for_report(sales: DataFrame, price_cap: float = PRICE_CAP) -> DataFrame:
    """Pre-aggregate sales by day, product, name and ``bajo_tope`` for the main report."""
    flagged = sales.withColumn("bajo_tope", F.col("precio_unitario") <= price_cap)
    return product_revenue(
        flagged, ["fecha", "id_producto", "nombre_producto", "bajo_tope"]
    )


def roll_up(aggregates: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Re-aggregate ``product_revenue`` output to a coarser grain."""
    revenue_sum = zero_if_null(F.sum("importe")).cast(AMOUNT_SUM_TYPE).alias("importe")
    return aggregates.groupBy(*by).agg(
        revenue_sum, zero_if_null(F.sum("lineas")).alias("lineas"), *extra_aggs
    )


def customer_average(sales: DataFrame) -> DataFrame:
    """Compute each customer's revenue, average ticket, active days, and first and last purchase."""
    return sales.groupBy("id_cliente").agg(
        revenue().alias("importe"),
        F.count("*").alias("lineas"),
        average_ticket().alias("venta_media"),
        F.count_distinct("fecha").alias("dias_activos"),
        F.min("fecha").alias("primera_compra"),
        F.max("fecha").alias("ultima_compra"),
    )


def product_revenue(
    sales: DataFrame, by: Sequence[str] = ("id_producto",)
) -> DataFrame:
    """Aggregate revenue, units and line count by product, or by the given columns."""
    return sales.groupBy(*by).agg(
        revenue().alias("importe"),
        units_sold().alias("unidades"),
        F.count("*").alias("lineas"),
    )


def top_products(
    sales: DataFrame, n: int = 5, by: Sequence[str] = ("id_producto",)
) -> DataFrame:
    """Return the top ``n`` groups by revenue. ``pct`` is each one's share of those ``n`` only."""
    return top_by_revenue(product_revenue(sales, by), by, n)


def top_by_revenue(aggregates: DataFrame, by: Sequence[str], n: int = 5) -> DataFrame:
    """Rank like ``top_products``, using groups whose ``importe`` is already aggregated."""
    top_groups = top_n(aggregates, [F.desc("importe"), *map(F.asc_nulls_last, by)], n)
    return top_groups.withColumn(
        "pct", format_percent(F.col("importe"), F.expr("sum(importe) OVER ()"))
    )


def product_label() -> Column:
    """Format a product as ``id (name)``, or just the id if its name is null."""
    name = F.concat(F.lit("("), "nombre_producto", F.lit(")"))
    return F.concat_ws(" ", "id_producto", name)


def product_ranking(sales: DataFrame) -> DataFrame:
    """Rank all products by revenue, with their share of the grand total."""
    products = checkpoint(product_revenue(sales))
    total = products.agg(F.sum("importe")).first()[0]
    revenue_col = F.col("importe")
    total = F.lit(total).cast(AMOUNT_SUM_TYPE)
    return running_count(
        products, [], [revenue_col.desc(), "id_producto"], "pos"
    ).select(
        "id_producto",
        "pos",
        "importe",
        "unidades",
        "lineas",
        percentage(revenue_col, one_if_zero(total)).alias("share"),
        format_percent(revenue_col, total).alias("pct"),
    )


def top_products_by_category_month(
    sales: DataFrame, dimension: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` products by revenue per category and month, with their group share."""
    sales_with_month = sales.withColumn("mes", month_start(F.col("fecha")))
    products = checkpoint(
        product_revenue(sales_with_month, ["mes", "id_producto"])
        .join(dimension, "id_producto")
        .select(
            F.struct("mes", "categoria").alias("shelf"),
            "id_producto",
            "nombre",
            "importe",
        )
    )
    totals = products.groupBy("shelf").agg(F.sum("importe").alias("total"))
    top_ranked = top_per_group(
        products, ["shelf"], [F.desc("importe"), "id_producto"], n
    )
    return top_ranked.join(totals, "shelf").select(
        "shelf.mes",
        "id_producto",
        "shelf.categoria",
        "nombre",
        "pos",
        "importe",
        percentage(F.col("importe"), one_if_zero(F.col("total"))).alias("share"),
    )


def category_breakdown(fact: DataFrame) -> DataFrame:
    """Aggregate overall, by category, by day and by both in one scan; ``nivel`` gives the grain."""
    daily_category_totals = checkpoint(product_revenue(fact, ["fecha", "categoria"]))
    sums = [
        zero_if_null(F.sum("importe")).cast(AMOUNT_SUM_TYPE).alias("importe"),
        zero_if_null(F.sum("unidades")).cast(UNITS_SUM_TYPE).alias("unidades"),
        zero_if_null(F.sum("lineas")).alias("transacciones"),
    ]
    level = F.get(
        F.lit(["dia_categoria", "dia", "categoria"]), F.grouping_id().cast("int")
    )
    subtotals = daily_category_totals.groupingSets(
        [("fecha", "categoria"), ("fecha",), ("categoria",)], "fecha", "categoria"
    ).agg(level.alias("nivel"), *sums)
    grand_total = daily_category_totals.agg(F.lit("total").alias("nivel"), *sums)
    avg_ticket = zero_if_null(ratio(F.col("importe"), F.col("transacciones")))
    return (
        subtotals.unionByName(grand_total, allowMissingColumns=True)
        .select("nivel", "fecha", "categoria", "importe", "unidades", "transacciones")
        .withColumn("ticket_medio", avg_ticket)
    )
