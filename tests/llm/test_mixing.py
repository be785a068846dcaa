"""Tests for Pfair scheduling and the resulting interleaved document stream."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, rows
from tests.llm.corpus import make_edge_case_documents
from tests.samples import make_df
from tillhouse.llm import mixing
from tillhouse.llm.pfair import pfair_schedule
from tillhouse.llm.queries import source_mix

DDL = "doc_id bigint, source string, text string"


def make_source_documents(spark, counts: dict[str | None, int], longest: int = 1):
    rng = random.Random(7)
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = ["x" * rng.randint(1, longest) for _ in sources]
    return make_df(spark, list(zip(range(len(sources)), sources, texts)), DDL)


def max_deviation(stream: list, weights: dict) -> Fraction:
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    total_weight = sum(exact_weights.values())
    return max(
        abs(allocated - slots * weight / total_weight)
        for source, weight in exact_weights.items()
        for slots, allocated in enumerate(
            accumulate(int(item == source) for item in stream), 1
        )
    )


def reference_schedule(weights: list[int], slots: int) -> list[tuple]:
    """Return a single-pass earliest-deadline-first schedule as (slot, source, block, release, deadline)."""
    period = sum(weights)
    allocated = [0] * len(weights)
    schedule = []
    for slot in range(slots):
        next_blocks = [
            (-(-(block + 1) * period // weight), source, block * period // weight)
            for source, (block, weight) in enumerate(zip(allocated, weights))
        ]
        deadline, source, release = min(
            candidate for candidate in next_blocks if candidate[2] <= slot
        )
        schedule.append((slot, source, allocated[source], release, deadline))
        allocated[source] += 1
    return schedule


@pytest.mark.parametrize(
    ("weights", "slots"),
    [
        ([7], 9),
        ([3, 3, 2, 2], 61),
        ([900, 1, 1, 2, 37, 350, 41, 5], 1337),
        ([2**60 + 1, 2**59 - 1, 2**55, 2**53, 1], 317),
    ],
    ids=["alone", "ties", "rare sources", "huge period"],
)
def test_segmented_schedule_matches_single_pass_reference(spark, weights, slots):
    schedule = pfair_schedule(spark, weights, slots, segment_slots=1)
    actual = rows(schedule.select("slot", "source", "block", "release", "deadline"))
    assert actual == reference_schedule(weights, slots)
    assert max_deviation([row[1] for row in actual], dict(enumerate(weights))) < 1


def test_long_stream_block_counts_match_weights_exactly(spark):
    weights = {"a": 250_007, "b": 50_021, "c": 3}
    source_col = F.expr(
        "CASE WHEN id < 3 THEN 'c' WHEN id < 50024 THEN 'b' ELSE 'a' END"
    )
    docs = spark.range(310_000).withColumns(
        {"doc_id": F.col("id"), "source": source_col}
    )
    mixed_df = mixing.mix_sources(
        docs, weights, sum(weights.values()), 1, 1, size=F.lit(1)
    )
    stream = mixed_df.filter("slot >= release AND slot < deadline")
    assert_rows(stream.groupBy("source").count(), weights.items())
    assert stream.select("slot").distinct().count() == sum(weights.values())


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 10, "b": 1, None: 2},
        {"a": 0.62, "b": 0.07, None: 0.31},
        {"a": 2**0.5, "b": 1e-9 / 3, None: 1 / 3},
    ],
)
def test_downsamples_and_upsamples_sources_to_match_weights(spark, weights):
    docs = make_source_documents(spark, {"a": 50, "b": 900, None: 200, "unweighted": 5})
    mixed_df = mixing.mix_sources(docs, weights, slots=300, block_size=1)
    stream = mixing.sort_by_schedule(mixed_df).collect()
    assert [row.slot for row in stream] == list(range(300))
    assert max_deviation([row.source for row in stream], weights) < 1
    assert all(row.release <= row.slot < row.deadline for row in stream)
    doc_counts = Counter(row.doc_id for row in stream if row.source == "a")
    assert (
        len(doc_counts) == 50
        and max(doc_counts.values()) - min(doc_counts.values()) <= 1
    )
    assert_rows(mixed_df.filter("epoch = 0").select(docs.columns), rows(docs))


def test_offsets_are_contiguous_and_independent_of_partitioning(
    spark, settings_for_test
):
    docs = make_source_documents(spark, {"hot": 3000, "b": 100, "c": 1}, longest=300)

    def run_mixing(num_partitions: int) -> list[tuple]:
        settings_for_test({"spark.sql.shuffle.partitions": str(num_partitions)})
        mixed_df = mixing.mix_sources(
            docs.repartition(num_partitions), {"hot": 1, "b": 1}, 20, 1000
        )
        return rows(
            mixed_df.select(
                "source", "source_offset", F.length("text"), "block", "doc_id"
            )
        )

    actual = run_mixing(1)
    assert actual == run_mixing(13)
    hot_rows = [row for row in actual if row[0] == "hot"]
    assert [row[1] for row in hot_rows] == [
        0,
        *accumulate(row[2] for row in hot_rows[:-1]),
    ]
    assert all(block == offset // 1000 for _, offset, _, block, _ in actual)


def test_source_leaves_slots_empty_after_max_epochs(spark):
    docs = make_source_documents(spark, {"a": 2, "b": 9})
    mixed_df = mixing.mix_sources(
        docs, {"a": 1, "b": 1}, slots=8, block_size=1, max_epochs=1
    )
    assert (
        "".join(row.source for row in mixing.sort_by_schedule(mixed_df).collect())
        == "ababbb"
    )


def test_quotas_cap_only_dominant_sources():
    sizes = {"hot": 700, "b": 200, "c": 95, None: 5}
    assert mixing.capped_quotas(sizes, 0.3, 10) == {
        "hot": 30,
        "b": 20,
        "c": 10,
        None: 1,
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "source", F.lit(None).cast("string")
    )
    mixed_df = mixing.mix_sources(docs, {None: 1}, slots=100, max_epochs=1)
    stream = mixing.sort_by_schedule(mixed_df)
    assert_rows(stream.select("text", "row"), rows(docs.select("text", "row")))
    assert mixed_df.select("source_offset").distinct().count() == docs.count()
    assert mixing.mix_sources(docs.limit(0), {}, slots=0).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mixing.mix_sources(docs, {None: -1}, slots=1)


def test_query_schedules_each_document_at_most_once(spark, sample_dir):
    mixed_df = source_mix(spark, sample_dir)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert_rows(mixed_df.select("doc_id"), rows(docs.select("doc_id")))
    assert mixed_df.filter("slot < release OR slot >= deadline").isEmpty()
    assert 0.8 < mixing.sort_by_schedule(mixed_df).count() / docs.count() < 1
