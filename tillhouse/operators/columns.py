"""Helpers for projecting and aligning DataFrame columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns whose expressions are too expensive to evaluate twice.

    Predicate pushdown copies a projected expression into the filter once per reference. The
    generator used here blocks that pushdown without adding a stage.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    computed_struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*passthrough_columns, F.inline(F.array(computed_struct)))


def isolate_codegen(expr: Column) -> Column:
    """Return an equivalent expression that gets its own generated method in a projection.

    The JVM does not JIT-compile methods over 8 kB, so they run ten times slower. Whole-stage
    codegen emits one method per stage, but splits out expressions a projection references twice.
    """
    return F.least(expr, expr)


def conform_columns(
    df: DataFrame, columns: Sequence[str], keep_extra: bool = False
) -> DataFrame:
    """Select the given string columns, adding missing ones as null."""
    selected_columns = [
        F.col(name) if name in df.columns else F.lit(None).cast("string").alias(name)
        for name in columns
    ]
    extra_columns = (
        [name for name in df.columns if name not in columns] if keep_extra else []
    )
    return df.select(*selected_columns, *extra_columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_if_small(df: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition rows from a small scan across all cores before expensive per-row work.

    Pass the source as ``scan_df`` if ``df`` is not a plain scan. Large scans are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan_df is None else scan_df).rdd.getNumPartitions()
    return df.repartition(parallelism) if num_partitions <= parallelism else df
