"""Small models fitted from aggregates: expected volume, trends, demand and customer segments."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import zero_if_null, ratio
from tillhouse.operators.kmeans import fit_centers, nearest_center, standardize
from tillhouse.sales.metrics import revenue, units_sold
from tillhouse.sales.schema import UNITS_SUM_TYPE
from tillhouse.scratch import materialize

HORIZON_DAYS = 28

# Candidate per-period decay factors for exponential weighting; the backtest selects one.
_DECAY_FACTORS = (0.0, 0.3, 0.5, 0.7, 0.85, 1.0)


class _DateSpan(NamedTuple):
    last: Column
    days: int


def _get_date_span(sales: DataFrame) -> _DateSpan:
    """Return the table's last date and the number of calendar days it covers."""
    first_day, last_day = sales.agg(
        F.unix_date(F.min("fecha")), F.unix_date(F.max("fecha"))
    ).first()
    if last_day is None:
        return _DateSpan(F.lit(None).cast("date"), 0)
    return _DateSpan(F.date_from_unix_date(F.lit(last_day)), last_day - first_day + 1)


def expected_volume(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return actual and expected line counts for each of the last ``horizon`` days.

    Fits ``lines = slope × day + weekday intercept`` to the earlier days by least squares. In
    closed form, the slope is the within-weekday covariance divided by the within-weekday variance.
    """
    span = _get_date_span(sales)
    daily_counts = sales.groupBy("fecha").agg(F.count("*").alias("lineas"))
    day_offset = F.datediff("fecha", span.last)
    line_count = F.col("lineas")
    is_holdout = day_offset > -horizon
    calendar = sales.sparkSession.range(
        horizon if span.days else 0, numPartitions=1
    ).select(F.date_sub(span.last, F.col("id").cast("int")).alias("fecha"))

    weekday_window = Window.partitionBy(F.weekday("fecha"))
    global_window = Window.partitionBy()
    x = F.when(~is_holdout, day_offset)
    y = F.when(~is_holdout, line_count)
    dx, dy = x - F.col("mean_x"), y - F.col("mean_y")
    return (
        daily_counts.join(calendar, "fecha", "full_outer")
        .withColumns(
            {
                "mean_x": F.avg(x).over(weekday_window),
                "mean_y": F.avg(y).over(weekday_window),
            }
        )
        .withColumn(
            "slope",
            ratio(
                F.sum(dx * dy).over(global_window), F.sum(dx * dx).over(global_window)
            ),
        )
        .filter(is_holdout)
        .select(
            "fecha",
            zero_if_null(line_count).alias("lineas"),
            (F.col("mean_y") + F.col("slope") * (day_offset - F.col("mean_x"))).alias(
                "esperadas"
            ),
        )
    )


def product_revenue_trend(sales: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each product's daily revenue over the table's date range.

    Days without sales count as zero. They add nothing to the sums, so no gap filling is needed.
    """
    span = _get_date_span(sales)
    n = F.lit(span.days)
    daily_revenue = sales.groupBy("id_producto", "fecha").agg(revenue().alias("y"))
    y = F.col("y")
    # Doubling the offset from the midpoint makes it an integer, which keeps the sum exact.
    doubled_x = (n - 1 - 2 * F.datediff(span.last, "fecha")).cast("decimal(7,0)")
    stats = daily_revenue.groupBy("id_producto").agg(
        F.count("*").alias("active"),
        F.sum(y).cast("double").alias("total"),
        F.var_pop(y).alias("active_variance"),
        (F.sum(y.cast("decimal(30,7)") * doubled_x).cast("double") / 2).alias("sxy"),
    )
    active_days = F.col("active")
    total = F.col("total")
    sxy = F.col("sxy")
    sxx = F.lit(span.days * (span.days**2 - 1) / 12)
    syy = active_days * F.col("active_variance") + total * total * ratio(
        n - active_days, n * active_days
    )
    return stats.select(
        "id_producto",
        ratio(total, n).alias("media_diaria"),
        ratio(sxy, sxx).alias("pendiente"),
        ratio(sxy * sxy, sxx * syy).alias("r2"),
    )


def product_periods(sales: DataFrame, period_days: int = HORIZON_DAYS) -> DataFrame:
    """Aggregate units per product and ``period`` of ``period_days`` days; 0 is the latest."""
    period = F.floor(
        F.datediff(_get_date_span(sales).last, "fecha") / period_days
    ).alias("period")
    return sales.groupBy("id_producto", period).agg(
        units_sold().alias("units"), F.count("*").alias("lines")
    )


def demand_forecast(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast each product's units in the last ``horizon`` days from the days before them.

    The level is the last training period's total, which tracks seasonality. It is allocated by
    each product's exponentially weighted history, which is far more stable than one period alone.
    The decay factor is selected by backtesting the same method on the last training period.
    """
    period, units = F.col("period"), F.col("units")
    demand = F.greatest(units.cast("double"), F.lit(0.0))

    def sum_period_units(index: int) -> Column:
        return zero_if_null(F.sum(F.when(period == index, units))).cast(UNITS_SUM_TYPE)

    def build_weighted_sums(start: int) -> Column:
        def sum_with_decay(decay: float) -> Column:
            return zero_if_null(
                F.sum(F.when(period >= start, demand * F.pow(decay, period - start)))
            )

        return F.array(*map(sum_with_decay, _DECAY_FACTORS))

    products = materialize(
        product_periods(sales, horizon)
        .groupBy("id_producto")
        .agg(
            sum_period_units(0).alias("unidades_reales"),
            sum_period_units(1).alias("unidades_previas"),
            build_weighted_sums(1).alias("past"),
            build_weighted_sums(2).alias("earlier_past"),
            F.max(period).alias("oldest"),
        )
        .filter(F.col("oldest") > 0)
    )

    decay_indices = range(len(_DECAY_FACTORS))
    previous_demand = F.greatest(F.col("unidades_previas").cast("double"), F.lit(0.0))
    totals = products.agg(
        zero_if_null(F.sum(previous_demand)).alias("level"),
        *[
            F.array(*[F.sum(F.col(name)[i]) for i in decay_indices]).alias(name)
            for name in ("past", "earlier_past")
        ],
    ).first()

    def allocate_demand(weights_col: str, index: int) -> Column:
        return zero_if_null(
            ratio(
                F.col(weights_col)[index] * totals["level"],
                F.lit(totals[weights_col][index]),
            )
        )

    errors = products.agg(
        *[
            zero_if_null(
                F.sum(F.abs(allocate_demand("earlier_past", i) - previous_demand))
            )
            for i in decay_indices
        ]
    ).first()
    best_index = min(decay_indices, key=lambda i: round(errors[i], 6))
    forecast = F.round(allocate_demand("past", best_index), 6).alias(
        "unidades_previstas"
    )
    return products.select(
        "id_producto", "unidades_reales", "unidades_previas", forecast
    )


def customer_segments(sales: DataFrame, k: int = 4) -> DataFrame:
    """Cluster customers by recency, frequency and spend; segment ids increase with mean spend."""
    customers = materialize(
        sales.groupBy("id_cliente").agg(
            F.datediff(_get_date_span(sales).last, F.max("fecha")).alias("recencia"),
            F.count("*").alias("lineas"),
            revenue().alias("importe"),
        )
    )
    features = {
        "recency": F.col("recencia").cast("double"),
        "frequency": F.log1p("lineas"),
        "spend": F.log1p(F.greatest(F.col("importe").cast("double"), F.lit(0.0))),
    }
    feature_cols = list(features)
    standardized = standardize(customers.withColumns(features), feature_cols)
    cluster = nearest_center(feature_cols, fit_centers(standardized, feature_cols, k))[
        "cluster"
    ]

    mean_spend = standardized.groupBy(cluster).agg(F.avg("importe")).collect()
    sorted_clusters = [
        index for index, _ in sorted(mean_spend, key=lambda row: (row[1], row[0]))
    ]
    segment = F.array_position(F.lit(sorted_clusters).cast("array<int>"), cluster) - 1
    return standardized.select(*customers.columns, segment.cast("int").alias("segment"))
