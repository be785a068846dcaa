"""Interleave sources so that every prefix of the stream matches the target proportions.

Each source is shuffled and split into equal-sized blocks, and a Pfair schedule assigns each block
a slot: after any number of slots, each source is less than one block from its target share. With
integer weights the schedule is periodic, so at most one period is computed and joined to the
documents. No step sorts an entire source in a single task.
"""

from collections.abc import Mapping
from fractions import Fraction
from math import gcd, isfinite, lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.pfair import pfair_schedule, count_released_blocks
from tillhouse.scratch import materialize_with_cleanup

# Limits the size of the source table, which is broadcast.
MAX_SOURCES = 1 << 18

# Broadcast schedules of up to this many slots. Longer ones use a shuffle join.
_MAX_BROADCAST_SLOTS = 1 << 18

# Weights are resolved to 1 / _MAX_PERIOD of their sum, which is finer than double precision.
_MAX_PERIOD = 1 << 61

# Slices per shuffle partition when computing a source's offsets. Small sources use fewer.
_SLICES_PER_TASK = 16

Weights = Mapping[str | None, float]


def source_sizes(
    docs: DataFrame, source_column: str = "source", size: Column | None = None
) -> dict[str | None, int]:
    """Return the total size of each source, from which target weights can be derived."""
    totals = docs.groupBy(F.col(source_column).cast("string")).agg(
        F.sum(_document_size(size))
    )
    rows = totals.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"Group the values of {source_column} into at most {MAX_SOURCES} sources"
        )
    return dict(rows)


def capped_quotas(
    sizes: Mapping[str | None, int], max_share: float, block_size: int
) -> dict[str | None, int]:
    """Return each source's block quota, capped at ``max_share`` of the whole corpus.

    If there are too few sources for that share, the cap is an equal split of the corpus.
    """
    cap = round(sum(sizes.values()) * max(max_share, 1 / max(len(sizes), 1)))
    return {name: -(-min(size, cap) // block_size) for name, size in sizes.items()}


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    slots: int,
    block_size: int = 8192,
    max_epochs: int | None = None,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Schedule the documents into a stream of ``slots`` blocks of ``block_size``.

    ``size`` defaults to the character count of ``text``, and is at least 1 even if null or empty.
    Documents are never split: each belongs to the ``block`` of its source in which it starts, at
    ``source_offset``. That block has a ``release``, a ``deadline`` and a ``slot``. Use
    ``sort_by_schedule`` to read the stream in order.

    Every row is returned. The slot is null if it falls past the end of the stream or the source has
    no weight. Release and deadline are also null if the block is never released. An exhausted
    source restarts, adding rows with a higher ``epoch``; after ``max_epochs`` its remaining slots
    stay empty. A null source maps to the key ``None``. Rows within a source are ordered by a hash
    of id and size, so duplicates are adjacent. Deadline ties go to the smaller source name.
    """
    spark = docs.sparkSession
    integer_weights = _to_integer_weights(weights)
    period = sum(integer_weights.values())
    sources = _build_source_table(
        docs, integer_weights, source_sizes(docs, source_column, size), slots
    )
    horizon = min(period, slots)
    schedule = materialize_with_cleanup(
        spark, lambda: pfair_schedule(spark, list(integer_weights.values()), horizon)
    ).withColumnsRenamed({"source": "number", "block": "step"})
    join_strategy = "broadcast" if horizon <= _MAX_BROADCAST_SLOTS else "shuffle_hash"

    temp_columns = {
        "name": F.col(source_column).cast("string"),
        "length": _document_size(size),
        "draw": F.xxhash64(id_column, _document_size(size), F.lit(seed)),
        "row": F.struct("*"),
    }
    prepared_df = docs.select(
        *[expr.alias(name) for name, expr in temp_columns.items()]
    )
    offsets_df = _with_start_offsets(
        prepared_df.join(F.broadcast(sources), F.expr("name <=> source"))
    )

    capacity = F.col("quota") * block_size
    last_epoch = F.greatest(
        F.floor((capacity - 1 - F.col("start")) / F.col("total")), F.lit(0)
    )
    if max_epochs is not None:
        last_epoch = F.least(last_epoch, F.lit(max_epochs - 1))
    period_start = F.expr(f"IF(block < quota, block DIV weight * {period}, NULL)")
    slot = period_start + F.col("slot")
    # Over-quota blocks get distinct negative join keys, which match nothing and avoid skew.
    step = F.expr("IF(block < quota, block % weight, -1 - block)")
    scheduled_df = (
        offsets_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int")))
        )
        .withColumn("source_offset", F.expr("epoch * total + start"))
        .withColumn("block", F.expr(f"source_offset DIV {block_size}"))
        .withColumn("step", step)
        .join(schedule.hint(join_strategy), ["number", "step"], "left")
    )
    schedule_columns = {
        "epoch": F.col("epoch"),
        "source_offset": F.col("source_offset"),
        "block": F.col("block"),
        "release": period_start + F.col("release"),
        "deadline": period_start + F.col("deadline"),
        "slot": F.when(slot < slots, slot),
    }
    input_columns = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in schedule_columns
    }
    return scheduled_df.where((F.col("epoch") == 0) | (slot < slots)).select(
        *[expr.alias(name) for name, expr in (input_columns | schedule_columns).items()]
    )


def sort_by_schedule(mixed_df: DataFrame) -> DataFrame:
    """Return the scheduled rows from ``mix_sources`` in stream order."""
    return mixed_df.where(F.col("slot").isNotNull()).orderBy("slot", "source_offset")


def _document_size(size: Column | None) -> Column:
    return F.greatest(
        (F.length("text") if size is None else size).cast("bigint"), F.lit(1)
    )


def _to_integer_weights(weights: Weights) -> dict[str | None, int]:
    """Reduce positive weights, read as exact decimals, to the smallest proportional integers."""
    if len(weights) > MAX_SOURCES or not all(
        isfinite(w) and w >= 0 for w in weights.values()
    ):
        raise ValueError(f"Give at most {MAX_SOURCES} weights, finite and not negative")
    names = sorted(
        (name for name in weights if weights[name]), key=lambda n: (n is None, n)
    )
    exact_weights = [Fraction(str(weights[name])) for name in names]
    scale = min(
        lcm(*[weight.denominator for weight in exact_weights]),
        _MAX_PERIOD / (sum(exact_weights) or 1),
    )
    integer_weights = [max(1, round(weight * scale)) for weight in exact_weights]
    divisor = gcd(*integer_weights)
    return {name: weight // divisor for name, weight in zip(names, integer_weights)}


def _build_source_table(
    docs: DataFrame,
    weights: dict[str | None, int],
    sizes: dict[str | None, int],
    slots: int,
) -> DataFrame:
    """Build a table of each source's size, slice count, weight, schedule index and block quota."""
    spark = docs.sparkSession
    corpus_size = sum(sizes.values())
    period = sum(weights.values()) or 1
    n_slices = _SLICES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    source_indices = {name: index for index, name in enumerate(weights)}
    source_stats = {
        "total": list(sizes.values()),
        "slices": [-(-n_slices * size // corpus_size) for size in sizes.values()],
        "weight": [weights.get(name) for name in sizes],
        "number": [source_indices.get(name) for name in sizes],
        "quota": [
            count_released_blocks(weights.get(name, 0), period, slots) for name in sizes
        ],
    }
    columns = {
        name: pa.array(values, pa.int64()) for name, values in source_stats.items()
    }
    names = pa.array(list(sizes), pa.string())
    return spark.createDataFrame(pa.table({"source": names, **columns}))


def _with_start_offsets(df: DataFrame) -> DataFrame:
    """Add ``start``, the cumulative size of the source's preceding rows in ``draw`` order.

    The ``draw`` hash is uniform, so equal-width ranges give balanced slices. A window computes the
    running total within each slice, and the totals of preceding slices are added to it. There are
    at most _SLICES_PER_TASK totals per shuffle partition plus one per source, so they can be
    broadcast.
    """
    slice_keys = ["part", "slice"]
    length = F.col("length")
    sliced_df = df.withColumns(
        {
            "part": F.xxhash64("source", F.col("source").isNull()),
            "slice": F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("slices")),
        }
    )
    totals = (
        sliced_df.groupBy(*slice_keys)
        .agg(F.sum(length).alias("length"))
        .toArrow()
        .to_pandas()
    )
    totals = totals.sort_values(slice_keys, ignore_index=True)
    totals["carried"] = totals.groupby("part")["length"].cumsum() - totals["length"]
    slice_offsets = df.sparkSession.createDataFrame(
        pa.table(totals.drop(columns="length"))
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.col("carried") + F.sum(length).over(running_window) - length
    return sliced_df.join(F.broadcast(slice_offsets), slice_keys).withColumn(
        "start", start
    )
