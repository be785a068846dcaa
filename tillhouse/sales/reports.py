"""Sales reports. Spark computes and formats the metrics; renderers only handle layout.

Metrics share one schema: ``section``, ``pos`` within the section, ``label``, ``value`` as a string,
and any additional table cells in ``details``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    format_count,
    euro_text,
    rounded_mean,
    money_text,
    zero_if_null,
)
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.ordering import top_n
from tillhouse.sales import metrics
from tillhouse.sales.quality import reason_counts
from tillhouse.scratch import checkpoint
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import (
    NO_DATA,
    UNDEFINED,
    Block,
    format_markdown_rows,
    format_markdown_table,
)

RECENT_DAYS = 20


def compute_sales_metrics(
    bronze: DataFrame,
    silver: DataFrame,
    quarantine: DataFrame,
    price_cap: float = metrics.PRICE_CAP,
) -> DataFrame:
    """Compute the main report: KPIs over all silver, and price-capped product and daily metrics.

    Silver is scanned once into a pre-aggregate from which its sections are derived. Every section
    has a small, bounded number of rows, and the sections are computed concurrently.
    """
    spark = silver.sparkSession

    def collect_concurrently(*builders: Callable[[], DataFrame]) -> DataFrame:
        tasks = [lambda builder=builder: builder().toArrow() for builder in builders]
        arrow_table = pa.concat_tables(
            run_concurrently(spark, *tasks), promote_options="default"
        )
        return spark.createDataFrame(arrow_table)

    def compute_silver_metrics() -> DataFrame:
        cells = checkpoint(metrics.aggregate_for_report(silver, price_cap))
        return collect_concurrently(
            *[
                partial(builder, cells)
                for builder in (_total_metrics, _product_metrics, _daily_metrics)
            ]
        )

    def compute_quality_metrics() -> DataFrame:
        pos = F.col("pos")
        reason_metric = _metric_struct("motivo", F.col("reason"), F.col("filas"), pos)
        top_reasons = _explode_metrics(
            reason_counts(quarantine).filter(pos <= 3), reason_metric
        )
        counts = _row_count_metric(bronze, "bronce"), _row_count_metric(
            quarantine, "cuarentena"
        )
        return union_by_name([top_reasons, *counts])

    return collect_concurrently(compute_silver_metrics, compute_quality_metrics)


def _total_metrics(cells: DataFrame) -> DataFrame:
    revenue = F.col("importe")
    line_count = F.col("lineas")
    extra_aggs = {
        "periodo_ini": F.min("fecha"),
        "periodo_fin": F.max("fecha"),
        "sobre_tope": zero_if_null(F.sum(F.when(~F.col("bajo_tope"), line_count))),
    }
    return _explode_metrics(
        metrics.roll_up(
            cells, [], *[expr.alias(name) for name, expr in extra_aggs.items()]
        ),
        _metric_struct("kpi", "ingresos", money_text(revenue)),
        _metric_struct("kpi", "transacciones", line_count),
        _metric_struct("kpi", "ticket_medio", rounded_mean(revenue, line_count)),
        *[_metric_struct("kpi", name, F.col(name)) for name in extra_aggs],
        _metric_struct("calidad", "plata", line_count),
    )


def _product_metrics(cells: DataFrame) -> DataFrame:
    product_cols = ["id_producto", "nombre_producto"]
    pos = F.col("pos")
    top_products = metrics.top_by_revenue(
        metrics.roll_up(cells.filter("bajo_tope"), product_cols), product_cols
    )
    label = F.concat_ws(" ", pos, "id_producto")
    revenue_text = money_text(F.col("importe"))
    product_metrics = F.collect_list(
        _metric_struct(
            "producto", label, revenue_text, pos, *map(F.col, [*product_cols, "pct"])
        )
    )
    top_product_kpi = _metric_struct(
        "kpi", "producto_lider", F.min_by(metrics.product_label(), pos)
    )
    return top_products.agg(
        F.array_append(product_metrics, top_product_kpi).alias("figures")
    ).select(F.inline("figures"))


def _daily_metrics(cells: DataFrame) -> DataFrame:
    day = F.col("fecha")
    line_count = F.col("lineas")
    pos = F.col("pos")
    return _explode_metrics(
        top_n(
            metrics.roll_up(cells.filter("bajo_tope"), ["fecha"]),
            [day.desc()],
            RECENT_DAYS,
        ),
        _metric_struct(
            "dia_importe", day, money_text(F.col("importe")), pos, line_count
        ),
        _metric_struct("dia_transacciones", day, line_count, pos),
    )


def render_sales_report(
    report_metrics: DataFrame,
    locations: Mapping[str, str],
    run_time: datetime,
    price_cap: float = metrics.PRICE_CAP,
) -> Iterator[Block]:
    """Render ``compute_sales_metrics`` output, with storage locations and recommended actions."""
    sections = _collect_sections(report_metrics)
    kpi = _values_by_label(sections["kpi"])
    layer_counts = _values_by_label(sections["calidad"])
    yield from _render_title(
        "Informe de ventas", kpi["periodo_ini"], kpi["periodo_fin"], run_time
    )
    yield "## Titular"
    yield f"Se han vendido {kpi['ingresos']} €. Producto líder: {kpi['producto_lider']}."
    yield from _render_kpi_table(
        kpi["ingresos"], kpi["ticket_medio"], kpi["transacciones"]
    )
    yield f"## Mejores productos (líneas de hasta {price_cap} €)"
    yield format_markdown_rows(
        ["id_producto", "nombre_producto", "importe", "pct"],
        [
            (product_id, name, value, pct)
            for _, value, product_id, name, pct in sections["producto"]
        ],
    )
    yield f"## Últimos días (líneas de hasta {price_cap} €)"
    yield format_markdown_rows(
        ["fecha", "importe_total", "transacciones"], sections["dia_importe"]
    )
    yield from _render_layer_table(layer_counts)
    yield format_markdown_rows(["motivo de rechazo", "filas"], sections["motivo"])
    yield from _render_storage_table(locations)
    yield "## Conclusiones"
    conclusions = []
    if sections["producto"]:
        conclusions.append(f"- Asegurar las existencias de {kpi['producto_lider']}.")
    for reason, row_count in sections["motivo"]:
        conclusions.append(f"- Corregir en origen «{reason}» ({row_count} filas).")
    if kpi["sobre_tope"] != "0":
        conclusions.append(
            f"- Revisar las {kpi['sobre_tope']} líneas de más de {price_cap} €."
        )
    yield conclusions or NO_DATA


def compute_full_report_tables(silver: DataFrame) -> DataFrame:
    """Compute totals per product and per day with no price cap; ``pct`` is a product's share."""
    products = metrics.product_ranking(silver).select(
        F.lit("producto").alias("section"),
        F.col("id_producto").alias("label"),
        "importe",
        F.col("lineas").alias("transacciones"),
        "pct",
    )
    daily_totals = metrics.daily_summary(silver).select(
        F.lit("dia").alias("section"),
        F.col("fecha").cast("string").alias("label"),
        "importe",
        "transacciones",
    )
    return union_by_name([products, daily_totals])


def render_full_report(
    tables: DataFrame,
    layer_counts: DataFrame,
    locations: Mapping[str, str],
    run_time: datetime,
) -> Iterator[Block]:
    """Render ``compute_full_report_tables`` output, with the single row of ``layer_counts``."""
    label = F.col("label")
    revenue_text = money_text(F.col("importe")).alias("importe")
    products, daily_totals = (
        tables.filter(F.col("section") == name) for name in ("producto", "dia")
    )
    total_revenue = F.sum("importe")
    line_count = F.sum("transacciones")
    start_date, end_date, *kpis = daily_totals.agg(
        F.min(label),
        F.max(label),
        money_text(F.coalesce(total_revenue, F.lit(0))),
        rounded_mean(total_revenue, line_count),
        F.coalesce(line_count, F.lit(0)),
    ).first()
    yield from _render_title(
        "Informe completo de ventas", start_date, end_date, run_time
    )
    yield from _render_kpi_table(*kpis)
    yield "## Productos"
    ranked = products.orderBy(F.desc("importe"), label)
    yield format_markdown_table(
        ranked.select(label.alias("id_producto"), revenue_text, "pct")
    )
    yield "## Días"
    yield format_markdown_table(
        daily_totals.orderBy(label).select(
            label.alias("fecha"), revenue_text, "transacciones"
        )
    )
    yield from _render_layer_table(layer_counts.first().asDict())
    yield from _render_storage_table(locations)


def compute_overview_metrics(sales: DataFrame) -> DataFrame:
    """Compute totals with distinct counts, the top five products and daily metrics."""
    total_revenue = F.col("ingresos")
    revenue_text = money_text(F.col("importe"))
    product_id = F.col("id_producto")
    units_text = money_text(F.col("unidades"))
    pos = F.col("pos")
    day = F.col("fecha")
    customer_count = F.col("clientes_unicos")
    avg_ticket = rounded_mean(total_revenue, F.col("con_importe"))
    return union_by_name(
        [
            _explode_metrics(
                metrics.kpis(sales),
                _metric_struct("kpi", "total_ventas", euro_text(total_revenue)),
                _metric_struct("kpi", "ticket_promedio", euro_text(avg_ticket)),
                _metric_struct(
                    "kpi", "num_transacciones", format_count(F.col("transacciones"))
                ),
                _metric_struct("kpi", "clientes_unicos", format_count(customer_count)),
                _metric_struct(
                    "kpi", "productos_unicos", format_count(F.col("productos_unicos"))
                ),
                _metric_struct("periodo", "inicio", F.col("periodo_ini")),
                _metric_struct("periodo", "fin", F.col("periodo_fin")),
            ),
            _explode_metrics(
                metrics.top_products(sales),
                _metric_struct(
                    "top_importe", product_id, revenue_text, pos, units_text
                ),
                _metric_struct("top_unidades", product_id, units_text, pos),
            ),
            _explode_metrics(
                metrics.daily_summary(sales),
                _metric_struct(
                    "dia_importe", day, revenue_text, F.unix_date(day), customer_count
                ),
                _metric_struct("dia_clientes", day, customer_count, F.unix_date(day)),
            ),
        ]
    )


def render_overview_report(
    report_metrics: DataFrame, run_time: datetime
) -> Iterator[Block]:
    """Render ``compute_overview_metrics`` output, with the definition of each KPI."""
    sections = _collect_sections(report_metrics)
    kpi = _values_by_label(sections["kpi"])
    period = _values_by_label(sections["periodo"])
    yield from _render_title(
        "Panorama de ventas", period["inicio"], period["fin"], run_time
    )
    yield "## Indicadores"
    yield format_markdown_rows(
        ["indicador", "valor", "definición"],
        [
            (
                "Ventas",
                kpi["total_ventas"],
                "unidades × precio, sumado en todas las líneas",
            ),
            ("Transacciones", kpi["num_transacciones"], "líneas de venta"),
            (
                "Ticket promedio",
                kpi["ticket_promedio"],
                "media de las líneas con importe",
            ),
            (
                "Clientes",
                kpi["clientes_unicos"],
                "códigos de cliente con alguna compra",
            ),
            (
                "Productos",
                kpi["productos_unicos"],
                "códigos de producto con alguna venta",
            ),
        ],
    )
    yield "## Mejores productos"
    yield format_markdown_rows(
        ["id_producto", "importe_total", "unidades"], sections["top_importe"]
    )
    yield "## Días"
    yield format_markdown_rows(
        ["fecha", "importe_total", "clientes_unicos"], sections["dia_importe"]
    )
    yield "## Conclusiones"
    yield (
        f"{kpi['clientes_unicos']} clientes compraron {kpi['productos_unicos']} productos, "
        f"a razón de {kpi['ticket_promedio']} por línea."
    )


def render_warehouse_report(
    breakdown: DataFrame, quarantine_counts: Mapping[str, int], run_time: datetime
) -> Iterator[Block]:
    """Render ``metrics.category_breakdown`` output, with quarantine row counts by source."""
    level, revenue = F.col("nivel"), F.col("importe")
    revenue_text = money_text(revenue).alias("importe")

    def get_grand_total(name: str) -> Column:
        return F.max(F.when(level == "total", F.col(name)))

    start_date, end_date, top_category, units, *kpis = breakdown.agg(
        F.min("fecha"),
        F.max("fecha"),
        F.min(F.when(level == "categoria", F.struct(-revenue, "categoria")))[
            "categoria"
        ],
        get_grand_total("unidades"),
        money_text(get_grand_total("importe")),
        rounded_mean(get_grand_total("importe"), get_grand_total("transacciones")),
        get_grand_total("transacciones"),
    ).first()
    yield from _render_title(
        "Informe del almacén de datos", start_date, end_date, run_time
    )
    yield "## Titular"
    yield f"Se han vendido {kpis[0]} € en {units} unidades. Categoría líder: {top_category or UNDEFINED}."
    yield from _render_kpi_table(*kpis)
    yield "## Por categoría"
    category_totals = breakdown.filter(level == "categoria").orderBy(
        revenue.desc(), "categoria"
    )
    yield format_markdown_table(
        category_totals.select("categoria", revenue_text, "unidades")
    )
    yield "## Por día"
    daily_totals = breakdown.filter(level == "dia").orderBy("fecha")
    yield format_markdown_table(
        daily_totals.select("fecha", revenue_text, "transacciones")
    )
    yield "## Por día y categoría"
    daily_category_totals = breakdown.filter(level == "dia_categoria").orderBy(
        "fecha", "categoria"
    )
    yield format_markdown_table(
        daily_category_totals.select("fecha", "categoria", revenue_text, "unidades")
    )
    yield "## Cuarentena"
    yield format_markdown_rows(["origen", "filas"], quarantine_counts.items())


def render_weekly_report(
    weekly_changes: DataFrame, run_time: datetime
) -> Iterator[Block]:
    """Summarize the latest row of ``trends.compute_weekly_changes``."""
    revenue = F.col("importe")
    week_start = F.col("semana")
    display_cols = {
        "fin": F.date_add(week_start, 6),
        "ingresos": money_text(revenue),
        "ticket": rounded_mean(revenue, F.col("transacciones")),
    }
    week = weekly_changes.orderBy(week_start.desc()).withColumns(display_cols).first()
    if week is None:
        yield from _render_title("Resumen semanal", None, None, run_time)
        yield NO_DATA
        return
    yield from _render_title("Resumen semanal", week["semana"], week["fin"], run_time)
    yield "## Titular"
    yield _weekly_headline(week)
    yield from _render_kpi_table(
        week["ingresos"], week["ticket"], week["transacciones"]
    )


def _weekly_headline(week) -> str:
    if week["cambio"] is None:
        return f"Primera semana con ventas: {week['ingresos']} €."
    if week["cambio"] == 0:
        return "Los ingresos igualan los de la semana anterior."
    pct_suffix = "" if week["cambio_pct"] is None else f" ({week['cambio_pct']:+.1f}%)"
    action = (
        "Reponer sus existencias"
        if week["cambio"] > 0
        else "Revisar su precio y existencias"
    )
    return (
        f"Los ingresos varían {week['cambio']:+.2f} €{pct_suffix} frente a la semana anterior, "
        f"sobre todo por {week['producto_motor']}. {action}."
    )


def render_advice_report(recommendations: DataFrame, n: int = 5) -> Iterator[Block]:
    """Render the ``n`` highest-priority rows per topic from ``advice.build_recommendations``."""
    top_recommendations = recommendations.filter(F.col("pos") <= n).orderBy(
        "area", "topic", "pos"
    )
    yield "# Conclusiones"
    yield format_markdown_table(
        top_recommendations.select("area", F.col("advice").alias("recomendación"))
    )


def _metric_struct(
    section: str,
    label: str | Column,
    value: Column,
    pos: int | Column = 0,
    *details: Column,
) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(pos).alias("pos"),
        F.lit(label).cast("string").alias("label"),
        F.coalesce(value.cast("string"), F.lit(UNDEFINED)).alias("value"),
        F.array(*[cell.cast("string") for cell in details])
        .cast("array<string>")
        .alias("details"),
    )


def _explode_metrics(df: DataFrame, *metric_structs: Column) -> DataFrame:
    return df.select(F.inline(F.array(*metric_structs)))


def _row_count_metric(df: DataFrame, layer: str) -> DataFrame:
    return _explode_metrics(
        df.groupBy().count(), _metric_struct("calidad", layer, F.col("count"))
    )


def _collect_sections(report_metrics: DataFrame) -> Mapping[str, list[tuple]]:
    """Collect metrics (at most two per calendar day) to the driver as table rows by section."""
    sections = defaultdict(list)
    for row in sorted(report_metrics.collect(), key=lambda row: row["pos"]):
        sections[row["section"]].append((row["label"], row["value"], *row["details"]))
    return sections


def _values_by_label(section: list[tuple]) -> dict[str, str]:
    return {label: value for label, value, *_ in section}


def _render_title(
    title: str, start_date: object, end_date: object, run_time: datetime
) -> Iterator[Block]:
    yield f"# {title}"
    yield (
        f"Periodo: del {start_date or UNDEFINED} al {end_date or UNDEFINED}. "
        f"Generado el {run_time.astimezone(UTC):%Y-%m-%d %H:%M} UTC."
    )


def _render_kpi_table(
    revenue: object, avg_ticket: object, line_count: object
) -> Iterator[Block]:
    yield "## Indicadores"
    yield format_markdown_rows(
        ["indicador", "valor", "definición"],
        [
            (
                "Ingresos",
                f"{revenue} €",
                "unidades × precio, sumado en todas las líneas",
            ),
            ("Ticket medio", f"{avg_ticket} €", "ingresos por línea"),
            ("Transacciones", line_count, "líneas de venta"),
        ],
    )


def _render_layer_table(counts: Mapping[str, object]) -> Iterator[Block]:
    yield "## Calidad"
    layers = ("bronce", "plata", "cuarentena")
    yield format_markdown_rows(
        ["capa", "filas"], [(name, counts[name]) for name in layers]
    )


def _render_storage_table(locations: Mapping[str, str]) -> Iterator[Block]:
    yield "## Almacenamiento"
    yield format_markdown_rows(["salida", "ubicación"], locations.items())
