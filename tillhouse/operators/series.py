"""Operators for daily or weekly time series, whose length is bounded by their date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    step_days: int,
    end_date: Column,
) -> DataFrame:
    """Fill each series with a row every ``step_days`` from its first date through ``end_date``.

    Added rows are null in all value columns. Rows after ``end_date`` are dropped.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    gap_end = F.coalesce(next_date, F.date_add(end_date, step_days))
    num_steps = (F.datediff(gap_end, date_col) / step_days).cast("int")
    offset = F.col("_offset")
    value_cols = [name for name in series.columns if name not in (*keys, date_col)]
    return (
        series.filter(F.col(date_col) <= end_date)
        .withColumn("_steps", num_steps)
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_steps") - 1)))
        .select(
            *keys,
            F.date_add(date_col, offset * step_days).alias(date_col),
            *[F.when(offset == 0, F.col(name)).alias(name) for name in value_cols],
        )
    )


def mark_peaks(
    series: DataFrame, date_col: str, value_col: str, previous_col: str, next_col: str
) -> DataFrame:
    """Add the previous and next values, and ``kind``: a strict ``peak``, ``trough`` or ``none``."""
    window = Window.orderBy(date_col)
    value = F.col(value_col)
    previous_value = F.col(previous_col)
    next_value = F.col(next_col)
    kind = (
        F.when((value > previous_value) & (value > next_value), "peak")
        .when((value < previous_value) & (value < next_value), "trough")
        .otherwise("none")
    )
    neighbours = {
        previous_col: F.lag(value_col).over(window),
        next_col: F.lead(value_col).over(window),
    }
    return series.withColumns(neighbours).withColumn("kind", kind)
