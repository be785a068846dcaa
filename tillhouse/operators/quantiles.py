"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import running_count

_FRACTION_TYPE = "decimal(5,4)"


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has non-null values, with one column per named quantile.

    Quantile q lies at position q * (n - 1) among the sorted values, interpolated linearly, and
    decimals stay exact. Spark's ``percentile`` holds a whole group in one task's memory; this
    builds a histogram of the values first and computes its cumulative counts in parallel.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    ranked = running_count(
        histogram, keys, [value_col], "_through", weight="count", total="_n"
    )

    def value_at(position: Column) -> Column:
        contains_position = position.between(
            F.col("_through") - F.col("count"), F.col("_through") - 1
        )
        return F.max(F.when(contains_position, F.col(value_col)))

    def interpolate_quantile(q: float) -> Column:
        position = F.lit(q).cast(_FRACTION_TYPE) * (F.col("_n") - 1)
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * (position % 1).cast(_FRACTION_TYPE)

    return (
        ranked.groupBy(*keys, "_n")
        .agg(*[interpolate_quantile(q).alias(name) for name, q in quantiles.items()])
        .drop("_n")
    )
