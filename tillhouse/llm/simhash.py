"""Near-duplicate detection with SimHash fingerprints.

Two fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks, however their bits
are partitioned. Blocks therefore serve as join keys, and only fingerprints in the same bucket are
compared (Manku, Jain and Das Sarma, 2007). Fingerprints are deduplicated first, and each task emits
a spanning forest instead of all matching pairs. Skewed buckets are salted into a few tiles. Members
of buckets that would exceed the tile limit are rebucketed with finer blocks, which bounds the
number of comparisons per fingerprint even for very large near-duplicate groups.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.frames import (
    NULL_ID_SENTINEL,
    per_text,
    row_identity,
    with_temp_columns,
)
from tillhouse.operators.graph import connected_components
from tillhouse.scratch import materialize

_BITS = 64
_SEED = 42

# Approximate cost of shuffling one fingerprint, measured in comparisons.
_COMPARISONS_PER_SHUFFLE = 100

# Number of fingerprints sampled per full tile when estimating bucket sizes.
_SAMPLED_PER_TILE = 32
_MAX_TILES = 16

_SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, counting duplicates. A text shorter than
    ``shingle_words`` words is a single shingle. Null or blank texts have a fingerprint of zero.
    """
    return per_text(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each group
    is a connected component, identified by its smallest id. Texts without words form an ordinary
    group. Duplicate rows are preserved, and ``component_id`` is null if all ids in a group are.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, id_column, text)
    return grouped.select(
        F.nullif(F.col("doc"), F.lit(NULL_ID_SENTINEL)).alias(id_column),
        "fingerprint",
        F.nullif(F.col("leader.doc"), F.lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``near_duplicate_groups``.

    Null ids sort last. If several rows share the smallest id, exactly one is kept.
    """
    keyed_docs, key_columns = with_temp_columns(docs, row_identity(id_column, text))
    representatives = (
        _assign_groups(docs, shingle_words, max_distance, id_column, text)
        .filter(F.struct("doc", "fingerprint") == F.col("leader"))
        .groupBy("doc", "fingerprint")
        .agg(F.min("digest").alias("digest"))
        .select("doc", "digest")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*key_columns)
    )
    numbered, (row_number_column,) = with_temp_columns(keyed_docs, {"copy": row_number})
    deduplicated = numbered.filter(F.col(row_number_column) == 1).join(
        materialize(representatives).toDF(*key_columns), key_columns, "left_semi"
    )
    return deduplicated.drop(*key_columns, row_number_column)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    tile_size: int = 1024,
    num_blocks: int | None = None,
) -> DataFrame:
    """Return ``(src, dst)`` edges whose connected components are exactly the near-duplicate groups.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values, each with a
    ``doc``. Edge endpoints are structs of both columns. ``tile_size`` and ``num_blocks`` affect
    the execution plan but not the groups.
    """
    num_blocks = num_blocks or _choose_block_count(fingerprints.count(), max_distance)
    masks = F.array(
        *[F.lit(mask).cast("bigint") for mask in block_masks(num_blocks, max_distance)]
    )
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    entries = fingerprints.select(
        "doc", "fingerprint", F.explode(masks).alias("mask")
    ).select("doc", "fingerprint", bucket.alias("bucket"))
    skewed_buckets = _find_skewed_buckets(entries, tile_size)
    entries_with_tiles = entries.join(skewed_buckets, "bucket", "left")
    is_oversized = F.col("tiles") > _MAX_TILES
    node_schema = "struct<doc: bigint, fingerprint: bigint>"
    edges = (
        _assign_cells(entries_with_tiles.filter(~is_oversized.eqNullSafe(True)))
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_verify_candidates, max_distance=max_distance),
            f"src {node_schema}, dst {node_schema}",
        )
    )
    if skewed_buckets.filter(is_oversized).isEmpty():
        return edges
    # If a matching pair shares only oversized buckets, both endpoints are among their members.
    oversized_members = materialize(
        entries_with_tiles.filter(is_oversized).select("doc", "fingerprint").distinct()
    )
    next_num_blocks = min(num_blocks + max(2, num_blocks // 2), _BITS)
    return edges.union(
        link_fingerprints(oversized_members, max_distance, tile_size, next_num_blocks)
    )


def block_masks(num_blocks: int, max_distance: int) -> list[int]:
    """Return signed bit masks; fingerprints within ``max_distance`` match on at least one."""
    if not 0 <= max_distance < num_blocks <= _BITS:
        raise ValueError(
            f"{num_blocks} blocks cannot isolate {max_distance} differing bits"
        )
    boundaries = [_BITS * block // num_blocks for block in range(num_blocks + 1)]
    single_masks = [
        (1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])
    ]
    combined_masks = [
        sum(subset) for subset in combinations(single_masks, num_blocks - max_distance)
    ]
    return np.array(combined_masks, np.uint64).view(np.int64).tolist()


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_column: str, text: str
) -> DataFrame:
    """Return each row's key and fingerprint, with its group representative's id and fingerprint."""
    columns = row_identity(id_column, text) | {
        "fingerprint": fingerprint(text, shingle_words)
    }
    hashed_docs = materialize(
        docs.select(*[expr.alias(name) for name, expr in columns.items()])
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"), F.count("*").alias("copies")
        )
    )
    edges = materialize(link_fingerprints(fingerprints, max_distance))
    node = F.struct("doc", "fingerprint")
    duplicate_nodes = (
        edges.select(F.explode(F.array("src", "dst")).alias("node"))
        .union(fingerprints.filter("copies > 1").select(node))
        .distinct()
    )
    groups = connected_components(duplicate_nodes, edges).select(
        "node.fingerprint", "component"
    )
    return hashed_docs.join(materialize(groups), "fingerprint", "left").select(
        *columns, F.coalesce("component", node).alias("leader")
    )


def _choose_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose the block count with the lowest estimated cost.

    More blocks mean more shuffled entries per fingerprint but fewer random bucket collisions.
    """

    def estimate_cost(num_blocks: int) -> float:
        bucket_size = num_fingerprints / 2 ** (
            _BITS * (num_blocks - max_distance) / num_blocks
        )
        return comb(num_blocks, max_distance) * (
            _COMPARISONS_PER_SHUFFLE + bucket_size / 2
        )

    return min(range(max_distance + 1, _BITS + 1), key=estimate_cost)


def _find_skewed_buckets(entries: DataFrame, tile_size: int) -> DataFrame:
    """Find buckets that need more than two ``tiles``. Sampling error only affects run time."""
    sample_interval = max(1, tile_size // _SAMPLED_PER_TILE)
    return materialize(
        entries.filter(F.pmod(F.hash("fingerprint"), F.lit(sample_interval)) == 0)
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") * sample_interval / tile_size).alias("tiles"))
        .filter("tiles > 2")
    )


def _assign_cells(entries: DataFrame) -> DataFrame:
    """Assign one ``cell`` per bucket, or one per pair of ``tiles`` for skewed buckets."""
    own_tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    other_tile = F.col("other")
    other_tiles = F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), own_tile)
    cell = F.xxhash64(
        "bucket", F.least(own_tile, other_tile), F.greatest(own_tile, other_tile)
    )
    replicated = entries.withColumn("other", F.explode_outer(other_tiles))
    return replicated.select(cell.alias("cell"), "doc", "fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_votes = np.zeros((len(texts), _BITS), np.int64)
    for text_votes, text in zip(bit_votes, texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted = [
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        ]
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
        ):
            bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, _BITS)
            text_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
    return pa.array(np.packbits(bit_votes > 0).view(np.int64))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges in each cell. Input is sorted by cell, so only the last one is buffered."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        last_cell_start = np.searchsorted(entries[0], entries[0, -1])
        yield _find_spanning_edges(*entries[:, :last_cell_start], max_distance)
        buffered = entries[:, last_cell_start:]
    yield _find_spanning_edges(*buffered, max_distance)


def _find_spanning_edges(
    cells: np.ndarray, doc_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of matches, comparing each cell's entries at increasing offsets."""
    _, node_to_entry, entry_to_node = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    parent = np.arange(len(node_to_entry))
    remaining_in_cell = (
        np.searchsorted(cells, cells, "right") - np.arange(len(cells)) - 1
    )
    active = np.flatnonzero(remaining_in_cell)
    offset = 1
    while len(active):
        diff_bits = (fingerprints[active] ^ fingerprints[active + offset]).view(
            np.uint64
        )
        matches = active[np.bitwise_count(diff_bits) <= max_distance]
        _union_trees(parent, entry_to_node[matches], entry_to_node[matches + offset])
        active = active[remaining_in_cell[active] > offset]
        offset = offset + 1

    def build_endpoints(nodes: np.ndarray) -> pa.StructArray:
        entries = node_to_entry[nodes]
        return pa.StructArray.from_arrays(
            [doc_ids[entries], fingerprints[entries]], ["doc", "fingerprint"]
        )

    non_roots = np.flatnonzero(parent != np.arange(len(parent)))
    return pa.record_batch(
        {
            "src": build_endpoints(non_roots),
            "dst": build_endpoints(_find_roots(parent, non_roots)),
        }
    )


def _union_trees(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each node pair, keeping the lower-indexed root."""
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find the root of each node, applying path halving in place."""
    while not np.array_equal(grandparents := parent[parent[nodes]], nodes):
        parent[nodes] = grandparents
        nodes = grandparents
    return nodes
