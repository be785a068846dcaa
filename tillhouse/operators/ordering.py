"""Order-dependent operators that stay parallel under data skew.

A plain window sends each group to one task. Here a *skewed* group, one with more rows than the
average task, is first range-partitioned on the sort order into *slices* of roughly equal size.
Windows run within each slice, and a table with one row per slice carries values across slices.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.numbers import zero_if_null
from tillhouse.scratch import checkpoint, materialize

# A group of up to this many rows is never worth slicing.
SMALL_GROUP = 20_000

# Expected sample size for a group at the skew threshold; large enough to detect it.
_SAMPLES_PER_HOT_KEY = 200

_SLICE = "_slice"

SortKey = str | Column


def top_n(df: DataFrame, order: Sequence[SortKey], n: int) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1 as ``pos``. Each task emits only its top n."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    n: int,
    name: str = "pos",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit inside each task before the shuffle, so group size does not matter.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, position).filter(F.col(name) <= n)


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    name: str,
    weight: str | None = None,
    total: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1, or compute the cumulative sum of ``weight`` if given.

    If ``total`` is given, add a column of that name holding the group total.
    """
    rows, skewed_rows = _slice_skewed_groups(df, keys, order)
    weight_sum = F.sum(F.col(weight) if weight else F.lit(1))
    window = _within_slice_window(keys, order)
    local_sums = {
        name: weight_sum.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    }
    if total:
        local_sums[total] = weight_sum.over(_with_unbounded_frame(window))
    windowed = rows.withColumns(local_sums)
    if skewed_rows is None:
        return windowed.drop(_SLICE)

    slice_size = F.col("_size")
    cross_slice_window = _cross_slice_window(keys)
    offsets = {name: _slice_offset(keys)}
    if total:
        offsets[total] = (
            F.sum(slice_size).over(_with_unbounded_frame(cross_slice_window))
            - slice_size
        )
    slice_sizes = skewed_rows.groupBy(*keys, _SLICE).agg(weight_sum.alias("_size"))
    group_sums = {
        column: F.col(column) + zero_if_null(F.col("_carried")[column])
        for column in local_sums
    }
    return (
        _attach_slice_values(windowed, keys, slice_sizes, offsets)
        .withColumns(group_sums)
        .drop("_carried")
    )


def with_successor(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    position: str,
    successor: str,
) -> DataFrame:
    """Add each row's position and next row, like ``with_neighbours`` without the predecessor."""
    return with_neighbours(df, keys, order, position, "_previous", successor).drop(
        "_previous"
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    position: str,
    predecessor: str,
    successor: str,
) -> DataFrame:
    """Add each row's position in its group, and the previous and next rows as structs.

    ``order`` is ascending and must be unique within a group. A missing neighbour is null.
    """
    rows, skewed_rows = _slice_skewed_groups(df, keys, order)
    row_struct = F.struct(
        *order, *[name for name in df.columns if name not in (*keys, *order)]
    )
    window = _within_slice_window(keys, order)
    windowed = rows.withColumns(
        {
            position: F.row_number().over(window).cast("bigint"),
            predecessor: F.lag(row_struct).over(window),
            successor: F.lead(row_struct).over(window),
        }
    )
    if skewed_rows is None:
        return windowed.drop(_SLICE)

    slice_bounds = skewed_rows.groupBy(*keys, _SLICE).agg(
        F.count("*").alias("_size"),
        F.min(row_struct).alias("_head"),
        F.max(row_struct).alias("_tail"),
    )
    cross_slice_values = {
        "rows": _slice_offset(keys),
        "before": F.lag("_tail").over(_cross_slice_window(keys)),
        "after": F.lead("_head").over(_cross_slice_window(keys)),
    }
    return (
        _attach_slice_values(windowed, keys, slice_bounds, cross_slice_values)
        .withColumn(position, F.col(position) + zero_if_null(F.col("_carried.rows")))
        .withColumn(predecessor, F.coalesce(predecessor, "_carried.before"))
        .withColumn(successor, F.coalesce(successor, "_carried.after"))
        .drop("_carried")
    )


class _SlicedRows(NamedTuple):
    rows: DataFrame
    crowded: DataFrame | None


def _slice_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[SortKey]
) -> _SlicedRows:
    """Return all rows with their slice ID, and separately the rows of any skewed groups."""

    def assign_slices(rows: DataFrame) -> DataFrame:
        # Range boundaries come from a random sample, so checkpoint to keep them stable.
        partitioned = rows.repartitionByRange(*keys, *order)
        return checkpoint(partitioned.withColumn(_SLICE, F.spark_partition_id()))

    if not keys:
        all_rows = assign_slices(df)
        return _SlicedRows(all_rows, all_rows)
    stored = materialize(df).withColumn(_SLICE, F.lit(0))
    skewed_keys = _find_skewed_keys(stored, keys)
    if skewed_keys is None:
        return _SlicedRows(stored, None)
    skewed_rows = assign_slices(_broadcast_join(stored, skewed_keys, keys, "left_semi"))
    return _SlicedRows(
        _broadcast_join(stored, skewed_keys, keys, "left_anti").unionByName(
            skewed_rows
        ),
        skewed_rows,
    )


def _find_skewed_keys(stored: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the skewed keys, at most one per shuffle partition, or None if there are none.

    Group sizes are estimated from a sample. A misclassified group only affects performance.
    """
    num_partitions = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_count = stored.count()
    if row_count <= SMALL_GROUP:
        return None
    skew_threshold = max(SMALL_GROUP, row_count / num_partitions)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / skew_threshold)
    sample_counts = (
        stored.sample(fraction, seed=0).groupBy(*keys).agg(F.count("*").alias("_seen"))
    )
    large_groups = sample_counts.filter(
        F.col("_seen") > skew_threshold * fraction
    ).orderBy(F.desc("_seen"))
    skewed_keys = checkpoint(large_groups.limit(num_partitions).drop("_seen"))
    return None if skewed_keys.isEmpty() else skewed_keys


def _within_slice_window(keys: Sequence[str], order: Sequence[SortKey]) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE).orderBy(*order)


def _cross_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_SLICE)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _slice_offset(keys: Sequence[str]) -> Column:
    return F.sum("_size").over(
        _cross_slice_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    )


def _attach_slice_values(
    rows: DataFrame, keys: Sequence[str], slices: DataFrame, values: dict[str, Column]
) -> DataFrame:
    """Evaluate ``values`` on ``slices`` and join them to ``rows`` as the ``_carried`` struct."""
    values_struct = F.struct(*[value.alias(name) for name, value in values.items()])
    slice_values = slices.select(*keys, _SLICE, values_struct.alias("_carried"))
    return _broadcast_join(rows, slice_values, [*keys, _SLICE], "left").drop(_SLICE)


def _broadcast_join(
    rows: DataFrame, small_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Null-safe join with ``small_df``, which is safe to broadcast at up to two rows per task."""
    aliases = {name: f"_their_{name}" for name in on}
    join_condition = reduce(
        operator.and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in aliases.items())
    )
    joined = rows.join(
        F.broadcast(small_df.withColumnsRenamed(aliases)), join_condition, how
    )
    return joined.drop(*aliases.values())
