"""Tests for branch-and-bound top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df
from tillhouse.llm.queries import nearest_vectors
from tillhouse.llm.queries_sql import NEAREST_VECTORS
from tillhouse.llm.search import branch_and_bound, quantize, top_inner_products

DDL = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int = 5
) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), candidate_id)
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        expected += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in ranked
        ]
    return expected


@pytest.mark.parametrize(
    ("count", "dimensions", "largest", "options"),
    [
        (600, 70, 100, {"cell_components": 700}),
        (600, 33, 1, {}),
        (300, 40, 10**8, {}),
        (20_000, 20, 50, {}),
    ],
    ids=["many cells", "many ties", "beyond doubles", "several tiles"],
)
def test_top_k_matches_brute_force(spark, count, dimensions, largest, options):
    matrix = np.random.default_rng(8).integers(
        -largest, largest + 1, (count, dimensions)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    step = count // 20 + 1
    df = make_df(spark, list(vectors.items()), DDL)
    result_df = top_inner_products(df.filter(f"vec_id % {step} = 0"), df, **options)
    assert_rows(result_df, brute_force_top_k(vectors, list(range(0, count, step))))


def test_most_candidates_are_pruned():
    candidates = np.random.default_rng(9).integers(-99, 99, (64, 500)).astype(float)
    allowed = np.ones((3, 500), bool)
    min_scores = np.full(3, -np.inf)
    rows, _, _ = branch_and_bound(
        candidates[:, :3], candidates, allowed, min_scores, k=5
    )
    assert np.bincount(rows).tolist() == [5, 5, 5]


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 7.0]),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf], [1e30], [1e9]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0])]
    df = make_df(spark, rows, "vec_id bigint, vector array<float>")
    vectors_df = with_conflicting_columns(df.withColumn("vector", quantize("vector")))
    quantized = {0: [256, -1], 1: [128], 2: [], 3: [0, 256, 1792]}
    assert_rows(
        top_inner_products(vectors_df, vectors_df),
        brute_force_top_k(quantized, list(quantized)),
    )


def test_self_match_is_optional_and_empty_inputs_return_no_rows(spark):
    single_df = make_df(spark, [(1, [2])], DDL)
    empty_df = make_df(spark, [], DDL)
    assert_rows(
        top_inner_products(single_df, single_df, skip_own_id=False), [(1, 1, 1, 4)]
    )
    for queries, candidates in [
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ]:
        assert top_inner_products(queries, candidates).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(nearest_vectors(spark, sample_dir), NEAREST_VECTORS, sample_dir)
