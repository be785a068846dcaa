"""Compare the skew-resistant operators with plain Python on data with one hot key."""

import random
from decimal import Decimal
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.samples import make_df
from tillhouse.operators import ordering
from tillhouse.operators.kmeans import fit_centers
from tillhouse.operators.merge import latest_by_key
from tillhouse.operators.quantiles import exact_quantiles

RNG = random.Random(5)
ROWS = [
    (
        RNG.choice(["hot"] * 6 + [None, None, "a", "z", f"solo{n}"]),
        n,
        RNG.randint(-5, 40),
    )
    for n in RNG.sample(range(5000), 1500)
]
GROUPS = [
    sorted(group, key=lambda row: row[1])
    for _, group in groupby(
        sorted(ROWS, key=lambda row: str(row[0])), lambda row: row[0]
    )
]


@pytest.fixture(params=["sliced", "whole"])
def skewed(request, spark, monkeypatch):
    if request.param == "sliced":
        monkeypatch.setattr(ordering, "SMALL_GROUP", 0)
    return make_df(spark, ROWS, "key string, n int, value int").repartition(5)


def test_latest_by_key(skewed):
    assert_rows(latest_by_key(skewed, ["key"], ["n"]), [group[-1] for group in GROUPS])


def test_running_count_is_consecutive_across_slices(skewed):
    expected = [
        (*row, pos) for group in GROUPS for pos, row in enumerate(reversed(group), 1)
    ]
    assert_rows(ordering.running_count(skewed, ["key"], [F.desc("n")], "pos"), expected)


def test_weighted_running_count_computes_global_cumulative_sum(skewed):
    sorted_rows = sorted(ROWS, key=lambda row: row[1])
    running_totals = accumulate(value for _, _, value in sorted_rows)
    expected = [(*row, total) for row, total in zip(sorted_rows, running_totals)]
    assert_rows(
        ordering.running_count(skewed, [], ["n"], "total", weight="value"), expected
    )


def test_with_successor_crosses_slice_boundaries(skewed):
    result = ordering.with_successor(skewed, ["key"], ["n"], "pos", "next")
    expected = [
        (row[1], pos, *next_row[1:])
        for group in GROUPS
        for pos, (row, next_row) in enumerate(zip(group, [*group[1:], (None,) * 3]), 1)
    ]
    assert_rows(result.select("n", "pos", "next.n", "next.value"), expected)


def test_exact_quantiles_interpolate(skewed):
    probabilities = {"min": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "max": 1.0}
    expected = [
        (group[0][0], *(Decimal(f"{q:.4f}") for q in quantiles))
        for group in GROUPS
        for quantiles in [
            np.quantile([row[2] for row in group], list(probabilities.values()))
        ]
    ]
    assert_rows(exact_quantiles(skewed, ["key"], "value", probabilities), expected)


def test_kmeans_finds_well_separated_clusters_regardless_of_partitioning(spark):
    means = np.array([(0, 0), (0, 9), (9, 0), (30, 30)], dtype=float)
    noise = np.random.default_rng(1).normal(size=(1020, 2))
    samples = np.repeat(means, [900, 50, 50, 20], axis=0) + noise
    points = make_df(spark, samples.tolist(), "x double, y double")
    centers, repartitioned_centers = (
        fit_centers(points.repartition(n), ["x", "y"], 4) for n in (1, 7)
    )
    np.testing.assert_allclose(centers, repartitioned_centers, atol=1e-8)
    assert all(np.linalg.norm(centers - mean, axis=1).min() < 1 for mean in means)


def test_kmeans_uses_every_center_despite_an_extreme_outlier(spark):
    points = make_df(spark, [(n / 100,) for n in range(100)] + [(1e6,)], "x double")
    assert len(fit_centers(points, ["x"], 4)) == 4
    assert len(fit_centers(points.filter("x = 0"), ["x"], 4)) == 1
