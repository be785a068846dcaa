"""Daily and weekly revenue trends. Weeks start on Monday."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import week_start
from tillhouse.functions.numbers import zero_if_null, percentage, ratio
from tillhouse.operators.series import fill_gaps, mark_peaks
from tillhouse.sales.metrics import product_revenue, revenue
from tillhouse.sales.schema import AMOUNT_SUM_TYPE

_DAYS_PER_WEEK = 7


def compute_daily_peaks(sales: DataFrame) -> DataFrame:
    """Flag revenue peaks by comparing each day with the previous and next days that have sales."""
    daily_revenue = sales.groupBy("fecha").agg(revenue().alias("importe"))
    return mark_peaks(
        daily_revenue, "fecha", "importe", "importe_anterior", "importe_siguiente"
    )


def compute_product_week_over_week(sales: DataFrame) -> DataFrame:
    """Compute the week-over-week revenue change per product.

    Each series runs from the product's first week to the latest week in ``sales``.
    """
    weekly_revenue = _aggregate_weekly_product_revenue(sales).select(
        "id_producto", "semana", "importe"
    )
    current_revenue = F.col("importe")
    previous_revenue = F.col("importe_previo")
    product_window = Window.partitionBy("id_producto").orderBy("semana")
    return (
        fill_gaps(
            weekly_revenue,
            ["id_producto"],
            "semana",
            _DAYS_PER_WEEK,
            _get_latest_week_start(sales),
        )
        .withColumn("importe", zero_if_null(current_revenue))
        .withColumn("importe_previo", F.lag(current_revenue).over(product_window))
        .withColumn(
            "cambio_pct",
            percentage(current_revenue - previous_revenue, previous_revenue),
        )
    )


def compute_weekly_changes(sales: DataFrame) -> DataFrame:
    """Compute weekly revenue, its change, and the product that contributed most to that change."""
    week = F.col("semana")
    current_revenue = F.col("importe")
    change = F.col("cambio")

    # Add a product's revenue to its own week and subtract it from the next, so the sum is the change.
    current_week_row = F.struct(
        week, current_revenue, "lineas", current_revenue.alias("cambio")
    )
    next_week_row = F.struct(
        F.date_add(week, _DAYS_PER_WEEK).alias("semana"),
        F.lit(0).cast(AMOUNT_SUM_TYPE).alias("importe"),
        F.lit(0).cast("bigint").alias("lineas"),
        (-current_revenue).alias("cambio"),
    )
    product_changes = (
        _aggregate_weekly_product_revenue(sales)
        .select("id_producto", F.inline(F.array(current_week_row, next_week_row)))
        .groupBy("semana", "id_producto")
        .agg(*[F.sum(name).alias(name) for name in ("importe", "lineas", "cambio")])
    )
    weekly_totals = product_changes.groupBy("semana").agg(
        F.sum(current_revenue).cast(AMOUNT_SUM_TYPE).alias("importe"),
        F.sum("lineas").alias("transacciones"),
        F.min_by("id_producto", F.struct(-change, "id_producto")).alias("riser"),
        F.min_by("id_producto", F.struct(change, "id_producto")).alias("faller"),
    )
    line_count = F.col("transacciones")
    previous_revenue = F.col("earlier")
    top_contributor = F.when(change > 0, F.col("riser")).when(
        change < 0, F.col("faller")
    )
    return (
        fill_gaps(
            weekly_totals, [], "semana", _DAYS_PER_WEEK, _get_latest_week_start(sales)
        )
        .withColumns(
            {
                "importe": zero_if_null(current_revenue),
                "transacciones": zero_if_null(line_count),
            }
        )
        .withColumn("earlier", F.lag(current_revenue).over(Window.orderBy(week)))
        .withColumn("cambio", current_revenue - previous_revenue)
        .select(
            week,
            current_revenue,
            line_count,
            zero_if_null(ratio(current_revenue, line_count)).alias("ticket_medio"),
            change,
            percentage(change, previous_revenue).alias("cambio_pct"),
            top_contributor.alias("producto_motor"),
        )
    )


def _aggregate_weekly_product_revenue(sales: DataFrame) -> DataFrame:
    sales_with_week = sales.withColumn("semana", week_start(F.col("fecha")))
    return product_revenue(sales_with_week, ["id_producto", "semana"])


def _get_latest_week_start(sales: DataFrame) -> Column:
    return sales.agg(week_start(F.max("fecha"))).scalar()
