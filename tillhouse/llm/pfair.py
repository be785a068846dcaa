"""Compute a Pfair schedule of arbitrary length in bounded-size segments.

For a source with share ``w``, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and is
due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest
deadline. After any number of slots, each source then deviates from its share by less than one
block (Baruah et al., 1996).

The slots occupied by a set of blocks do not depend on the order in which they are scheduled, so
each segment can independently determine which slots remain free after scheduling the blocks that
are released and due within it. At most one block per source crosses a segment boundary. Scheduling
those blocks on the free slots is a much smaller instance of the same problem, and solving it
assigns each of them to a segment. The result is identical to a single pass over all slots.
"""

from collections.abc import Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.scratch import materialize

# Minimum slots per source in a segment, so that few blocks cross a segment boundary.
_SLOTS_PER_SOURCE = 4

_BLOCK = ["source", "block", "release", "deadline"]
_MATCH_SCHEMA = ", ".join(f"{name} bigint" for name in [*_BLOCK, "slot"])


def count_released_blocks(weight: int, period: int, num_slots: int) -> int:
    """Count the blocks released in the first ``num_slots`` slots at share ``weight / period``."""
    return -(-num_slots * weight // period)


def pfair_schedule(
    spark: SparkSession,
    weights: Sequence[int],
    num_slots: int,
    segment_slots: int = 1 << 16,
) -> DataFrame:
    """Return the ``source``, ``block``, ``release`` and ``deadline`` for each ``slot``.

    A source is an index into ``weights``, which must be positive. Deadline ties go to the lower
    index. ``segment_slots`` controls per-task memory use and does not affect the result.
    """
    initial_span = max(segment_slots, _SLOTS_PER_SOURCE * len(weights))
    growth_factor = initial_span // max(len(weights), 1)

    def schedule_blocks(blocks: DataFrame, free: DataFrame, span: int) -> DataFrame:
        if span >= num_slots:
            return _match_within_segments(
                blocks.withColumn("slot", F.col("release")), free, span
            )
        crosses_boundary = F.expr(f"release DIV {span} < (deadline - 1) DIV {span}")
        interior = blocks.filter(~crosses_boundary).withColumn("slot", F.col("release"))
        remaining_slots = (
            _match_within_segments(interior, free, span)
            .filter("block IS NULL")
            .select("slot")
        )
        crossing = schedule_blocks(
            *map(materialize, (blocks.filter(crosses_boundary), remaining_slots)),
            span * growth_factor,
        )
        # Unassigned blocks still compete for slots in the last segment.
        crossing = crossing.filter("block IS NOT NULL").fillna({"slot": num_slots - 1})
        return _match_within_segments(interior.unionByName(crossing), free, span)

    matches = schedule_blocks(
        _generate_blocks(spark, weights, num_slots),
        spark.range(num_slots).toDF("slot"),
        initial_span,
    )
    return matches.dropna()


def _generate_blocks(
    spark: SparkSession,
    weights: Sequence[int],
    num_slots: int,
    batch_size: int = 1 << 16,
) -> DataFrame:
    """Generate all blocks released within ``num_slots``, in batches to avoid skew by source."""
    period = sum(weights)
    columns = {
        "source": range(len(weights)),
        "weight": weights,
        "blocks": [
            count_released_blocks(weight, period, num_slots) for weight in weights
        ],
    }
    sources = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    # Use decimals because the product can overflow a long.
    scaled_block = f"CAST(block AS DECIMAL(19, 0)) * {period}"
    return (
        spark.createDataFrame(sources)
        .filter("blocks > 0")
        .withColumn("first", F.expr(f"explode(sequence(0, blocks - 1, {batch_size}))"))
        .repartition(1 + num_slots // batch_size)
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(first, least(first + {batch_size}, blocks) - 1))"
            ),
        )
        .withColumn("release", F.expr(f"{scaled_block} DIV weight"))
        .withColumn(
            "deadline", F.expr(f"({scaled_block} + {period} + weight - 1) DIV weight")
        )
        .select(_BLOCK)
    )


def _match_within_segments(blocks: DataFrame, free: DataFrame, span: int) -> DataFrame:
    """Match each segment's free slots to the blocks whose ``slot`` falls in that segment."""
    grouped_blocks, grouped_slots = (
        df.withColumn("segment", F.expr(f"slot DIV {span}")).groupBy("segment")
        for df in (blocks, free)
    )
    return grouped_blocks.cogroup(grouped_slots).applyInArrow(
        _earliest_deadline_first, _MATCH_SCHEMA
    )


def _earliest_deadline_first(blocks: pa.Table, free: pa.Table) -> pa.Table:
    """Assign blocks to slots by earliest deadline, padding unmatched blocks or slots with nulls."""
    blocks = blocks.sort_by([("deadline", "ascending"), ("source", "ascending")])
    releases = blocks["release"].to_pylist()
    slots = sorted(free["slot"].to_pylist())
    unreleased = sorted(range(len(blocks)), key=releases.__getitem__, reverse=True)
    ready_heap, assignments = [], []
    for slot in slots:
        while unreleased and releases[unreleased[-1]] <= slot:
            heappush(ready_heap, unreleased.pop())
        assignments.append(heappop(ready_heap) if ready_heap else None)
    unassigned = ready_heap + unreleased
    block_indices = pa.array(assignments + unassigned, pa.int64())
    block_columns = {name: blocks[name].take(block_indices) for name in _BLOCK}
    return pa.table(
        block_columns | {"slot": pa.array(slots + [None] * len(unassigned), pa.int64())}
    )
