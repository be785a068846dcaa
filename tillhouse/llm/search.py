"""Exact top-k inner product search using branch and bound over blocks of dimensions.

Candidates are stored in dimension-major order, and scores are accumulated one block of dimensions
at a time. By Cauchy-Schwarz, the remaining dimensions contribute at most the product of the
remaining norms, which gives lower and upper bounds on each final score. Candidates that can no
longer reach a query's top k are pruned (de Vries et al., 2002).

Spark partitions the work into a grid of query blocks and candidate shards, both of bounded size.
Each cell emits k rows per query. Nothing is broadcast, so the query set can be as large as the
candidate set.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import run_indices, positions_in_runs
from tillhouse.operators.ordering import top_per_group
from tillhouse.scratch import materialize

_DIMENSIONS_PER_BLOCK = 16

# Batch sizes chosen so that the partial scores fit in the CPU cache.
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 64, 2048

# Below this fraction of remaining pairs, per-pair scoring is faster than matrix multiplication.
_SPARSE_SHARE = 0.05


def quantize(vector_column: str, scale: int = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``; null if non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector_column, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    cell_components: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, candidate id and ``score``.

    Vectors are integer arrays (see ``quantize``), so scores are exact. Ties go to the smaller id,
    and a query returns fewer than ``k`` rows only if there are too few candidates. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically largest vector. A
    row is excluded if its id, vector or any component is null, or if its squared norm overflows a
    long. Each task holds about ``cell_components`` vector components per input at a time.
    """
    valid_queries, valid_candidates = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    num_dimensions = (
        valid_queries.union(valid_candidates).agg(F.max("dimensions")).first()[0] or 1
    )
    rows_per_cell = max(1, cell_components // num_dimensions)
    num_blocks = max(1, -(-valid_queries.count() // rows_per_cell))
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(
        -(-valid_candidates.count() // rows_per_cell), -(-num_partitions // num_blocks)
    )

    def assign_cells(df: DataFrame, block: Column, shard: Column) -> DataFrame:
        replicated = df.withColumn("block", block).withColumn("shard", shard)
        cell = (F.col("block").cast("bigint") * num_shards + F.col("shard")).alias(
            "cell"
        )
        return replicated.select(cell, "id", "vector")

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        return _search_cell(cell_queries, cell_candidates, k, skip_own_id)

    matches = (
        assign_cells(
            valid_queries, hash_to_bucket(num_blocks), explode_buckets(num_shards)
        )
        .groupBy("cell")
        .cogroup(
            assign_cells(
                valid_candidates,
                explode_buckets(num_blocks),
                hash_to_bucket(num_shards),
            ).groupBy("cell")
        )
        .applyInArrow(search, "query_id bigint, id bigint, score bigint")
    )
    ranked = top_per_group(matches, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def branch_and_bound(
    queries: np.ndarray,
    candidates: np.ndarray,
    pair_mask: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and scores of pairs that may rank in the top ``k``.

    Both matrices have one row per dimension. ``pair_mask`` selects the eligible pairs, and
    ``thresholds`` holds, per query, a score that ``k`` other candidates are known to reach.
    """
    blocks = [
        slice(start, start + _DIMENSIONS_PER_BLOCK)
        for start in range(0, len(queries), _DIMENSIONS_PER_BLOCK)
    ]
    block_iter = zip(
        blocks, _suffix_norms(queries, blocks), _suffix_norms(candidates, blocks)
    )
    active_pairs = pair_mask
    columns = np.arange(candidates.shape[1])
    scores = np.zeros(active_pairs.shape, queries.dtype)
    # Allow for rounding error in the bounds so that no pair is pruned incorrectly.
    tolerances = 1e-12 * _norms(queries) * _norms(candidates).max()

    for block, query_suffix_norms, candidate_suffix_norms in block_iter:
        scores += queries[block].T @ candidates[block, columns]
        residual_bound = (
            np.outer(query_suffix_norms, candidate_suffix_norms[columns])
            + tolerances[:, None]
        )
        if len(columns) >= k:
            lower_bounds = np.where(active_pairs, scores - residual_bound, -np.inf)
            thresholds = np.maximum(thresholds, np.partition(lower_bounds, -k)[:, -k])
        active_pairs = active_pairs & (scores + residual_bound >= thresholds[:, None])
        active_candidates = active_pairs.any(axis=0)
        if not active_candidates.all():
            active_pairs = active_pairs[:, active_candidates]
            scores = scores[:, active_candidates]
            columns = columns[active_candidates]
        if np.count_nonzero(active_pairs) <= _SPARSE_SHARE * active_pairs.size:
            break

    rows, active_columns = np.nonzero(active_pairs)
    scores = scores[rows, active_columns]
    columns = columns[active_columns]
    for block, query_suffix_norms, candidate_suffix_norms in block_iter:
        scores += np.einsum(
            "dp,dp->p", queries[block, rows], candidates[block, columns]
        )
        residual_bound = (
            query_suffix_norms[rows] * candidate_suffix_norms[columns]
            + tolerances[rows]
        )
        active_pairs = scores + residual_bound >= thresholds[rows]
        rows = rows[active_pairs]
        columns = columns[active_pairs]
        scores = scores[active_pairs]
    return rows, columns, scores.astype(np.int64)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return materialize(
        df.select(
            F.col(id_column).cast("bigint"), F.col(vector_column).cast("array<bigint>")
        )
        .toDF("id", "vector")
        .filter(F.col("id").isNotNull() & (squared_norm < 2.0**63))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _search_cell(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Scan all candidates for each query batch, raising pruning thresholds as matches improve."""
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_matrix, candidate_matrix = _to_dimension_major(
        queries["vector"], candidates["vector"]
    )
    results = [np.empty((3, 0), np.int64)]
    for query_slice in _batch_slices(len(query_ids), _QUERIES_AT_ONCE):
        top_k = np.empty((3, 0), np.int64)
        thresholds = np.full(len(query_ids[query_slice]), -np.inf)
        for candidate_slice in _batch_slices(len(candidate_ids), _CANDIDATES_AT_ONCE):
            pair_mask = (
                query_ids[query_slice, None] != candidate_ids[candidate_slice]
            ) | (not skip_own_id)
            batch_matrices = (
                query_matrix[:, query_slice],
                candidate_matrix[:, candidate_slice],
            )
            rows, columns, scores = branch_and_bound(
                *batch_matrices, pair_mask, thresholds, k
            )
            top_k = np.hstack(
                [top_k, [rows, candidate_ids[candidate_slice][columns], scores]]
            )
            top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
            rank = positions_in_runs(np.bincount(top_k[0])) + 1
            thresholds[top_k[0, rank == k]] = top_k[2, rank == k]
            top_k = top_k[:, rank <= k]
        results.append(np.vstack([query_ids[query_slice][top_k[0]], top_k[1:]]))
    return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])


def _to_dimension_major(*vector_arrays: pa.ChunkedArray) -> list[np.ndarray]:
    """Build matrices with one row per dimension, as float64 if scores stay exact, else int64."""
    lengths = [pc.list_value_length(vectors).to_numpy() for vectors in vector_arrays]
    num_dimensions = max(sizes.max(initial=1) for sizes in lengths)
    matrices = [np.zeros((num_dimensions, len(sizes)), np.int64) for sizes in lengths]
    for matrix, vectors, sizes in zip(matrices, vector_arrays, lengths):
        matrix[positions_in_runs(sizes), run_indices(sizes)] = pc.list_flatten(
            vectors
        ).to_numpy()
    is_exact_in_float = (
        np.prod([_norms(matrix).max(initial=0) for matrix in matrices]) < 2.0**52
    )
    return (
        [matrix.astype(float) for matrix in matrices] if is_exact_in_float else matrices
    )


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("dv,dv->v", matrix, matrix))


def _suffix_norms(matrix: np.ndarray, blocks: list[slice]) -> np.ndarray:
    """Return the norm of each vector over the dimensions remaining after each block."""
    squared_norms = np.array(
        [np.einsum("dv,dv->v", matrix[block], matrix[block]) for block in blocks]
    )
    suffix_sums = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
    return np.sqrt(np.vstack([suffix_sums, np.zeros(matrix.shape[1])]))


def _batch_slices(count: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]
