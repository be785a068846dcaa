"""Pack document pieces into as few training sequences as possible.

Pieces are hashed into partitions of bounded size, and each is packed with best-fit decreasing. A
partition is provably optimal if its sequence count equals the lower bound. Partitions with an
optimality gap are combined into small random groups, which pool and repack the pieces of their
underfilled sequences. A group keeps the result only if it saves a sequence. Only lengths are
shuffled until the assignments are joined back to the pieces.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bins import best_fit_decreasing, lower_bound
from tillhouse.llm.frames import with_temp_columns
from tillhouse.operators.columns import union_by_name
from tillhouse.scratch import materialize

# Average number of partitions per repacking group.
_PARTNERS = 4

_PLAN = ("key", "length", "partition", "bin", "offset", "sequences", "lower_bound")
_PLAN_SCHEMA = ", ".join(f"{name} bigint" for name in _PLAN)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    pieces_per_partition: int = 16384,
    max_repack_rounds: int = 3,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    ``pieces`` needs the id, ``piece`` and ``length`` columns from ``tokenize_into_pieces``; a
    length that is null or outside 1 to ``capacity`` is an error. Every row is assigned exactly
    once, even if its id is null or duplicated. Each row also gets its ``partition``, the number of
    ``sequences`` in that partition and their ``lower_bound``. If the two are equal, the partition
    is packed optimally. Repacking stops when all partitions are optimal, a round brings no
    improvement, or ``max_repack_rounds`` is reached.
    """
    keyed_pieces, (key,) = with_temp_columns(
        pieces, {"key": F.monotonically_increasing_id()}
    )
    materialized_pieces = materialize(keyed_pieces)
    n_partitions = max(1, -(-materialized_pieces.count() // pieces_per_partition))
    piece_hash = F.nvl2(id_column, F.xxhash64(id_column, "piece"), F.xxhash64(key))
    items = materialized_pieces.select(
        F.col(key), "length", F.pmod(piece_hash, F.lit(n_partitions))
    ).toDF(*_PLAN[:3])

    def pack(partition: pd.DataFrame) -> pd.DataFrame:
        return _with_bin_stats(_pack_partition(partition, capacity), capacity)

    def repack(group: pd.DataFrame) -> pd.DataFrame:
        return _repack_open_bins(group[list(_PLAN)], capacity)

    optimal_plans = []
    plan = materialize(items.groupBy("partition").applyInPandas(pack, _PLAN_SCHEMA))
    has_gap = F.col("sequences") > F.col("lower_bound")
    for round_index in range(max_repack_rounds):
        candidate_bins = plan.where(has_gap & (F.col("offset") == 0))
        n_gap_partitions, n_bins_before = candidate_bins.agg(
            F.count_if(F.col("bin") == 0), F.count("*")
        ).first()
        if n_gap_partitions < 2:
            break
        n_groups = max(1, n_gap_partitions // _PARTNERS)
        group_key = F.pmod(
            F.xxhash64("partition", F.lit(round_index)), F.lit(n_groups)
        ).alias("group")
        optimal_plans.append(plan.where(~has_gap))
        plan = materialize(
            plan.where(has_gap).groupBy(group_key).applyInPandas(repack, _PLAN_SCHEMA)
        )
        if n_groups == 1 or plan.where("offset = 0").count() == n_bins_before:
            break

    assignments = union_by_name([*optimal_plans, plan]).select(
        F.col("key").alias(key),
        (F.col("bin") * n_partitions + F.col("partition")).alias("sequence_id"),
        "offset",
        "partition",
        "sequences",
        "lower_bound",
    )
    # A hash join avoids sorting the token ids; its build side contains only the assignments.
    return (
        materialized_pieces.drop(*assignments.columns[1:])
        .join(assignments.hint("shuffle_hash"), key)
        .drop(key)
    )


def assemble_sequences(
    packed_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    The lengths define the boundaries for an attention mask.
    """
    piece = F.struct("offset", F.col(id_column).alias("doc"), "length", "ids")
    pieces = F.col("pieces")
    token_ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            pieces["doc"].alias("doc_ids"),
            pieces["length"].alias("lengths"),
            token_ids.alias("ids"),
        )
    )


def _pack_partition(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Assign bins and offsets, sorting by key first so that task retries are deterministic."""
    items = items.sort_values("key")
    bins, offsets = best_fit_decreasing(items["length"].to_numpy(), capacity)
    return items.assign(bin=bins, offset=offsets)


def _with_bin_stats(plan: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Renumber each partition's bins from 0, and add the bin count and its lower bound."""
    by_partition = plan.groupby("partition")
    return plan.assign(
        bin=by_partition["bin"].rank(method="dense").astype("int64") - 1,
        sequences=by_partition["bin"].transform("nunique"),
        lower_bound=by_partition["length"].transform(lower_bound, capacity),
    )


def _repack_open_bins(plan: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack underfilled bins and distribute them round-robin across the partitions."""
    is_underfilled = (
        plan.groupby(["partition", "bin"])["length"].transform("sum") < capacity
    )
    repacked = _pack_partition(plan[is_underfilled], capacity)
    if repacked["bin"].nunique() >= (plan["offset"][is_underfilled] == 0).sum():
        return plan
    partition_ids = np.unique(plan["partition"])
    redistributed = repacked.assign(
        partition=partition_ids[repacked["bin"] % len(partition_ids)],
        bin=repacked["bin"] + len(plan),
    )
    return _with_bin_stats(pd.concat([plan[~is_underfilled], redistributed]), capacity)
