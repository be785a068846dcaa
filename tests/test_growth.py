"""Check that task sizes and shuffles grow no faster than the input. All data is synthetic."""

import re
from functools import partial
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, rows
from tests.samples import (
    CATALOG_DDL,
    HEADER,
    timestamp_at,
    bronze,
    make_df,
    write_files,
)
from tests.site_samples import SITE_DATASETS
from tillhouse.operators import merge
from tillhouse.plans.lake import SalesLake
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sales.rules import strict_rules
from tillhouse.site import search
from tillhouse.sources.table import Table
from tillhouse.streaming.drops import ingest_drops
from tillhouse.streaming.runner import Schedule


def test_streaming_ingest_avoids_one_task_per_file(spark, tmp_path, out):
    files = {
        f"{n}.csv": f"{HEADER}\n2025-01-03,C{n:03},P001,Lupa,1,10\n"
        for n in range(1, 301)
    }
    landing_dir = write_files(tmp_path / "drops", files)
    lake = SalesLake(spark, out)
    original_conf = spark.conf.getAll
    query = ingest_drops(
        lake, landing_dir, strict_rules(), Schedule(str(tmp_path / "offsets"))
    )
    assert query.id in [active.id for active in spark.streams.active]
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < len(files)
    assert lake.silver.read().count() == len(files)
    assert spark.conf.getAll == original_conf


def test_merge_leaves_prefilter_false_positives_unchanged(spark):
    target = spark.range(2_000).withColumns(
        {"at": F.lit(1), "action": F.lit(merge.KEPT)}
    )
    updates = spark.range(1_900, 2_100).withColumn("at", (F.col("id") % 3).cast("int"))
    upsert = partial(merge.upsert_newer, keys=["id"], version=["at"])
    candidate_counts = []

    def spy_upsert(candidates_df, batch_df):
        candidate_counts.append(candidates_df.count())
        return upsert(candidates_df, batch_df)

    merged = merge.merge_small_batch(target, updates, ["id"], spy_upsert, expected=200)
    assert rows(merged) == rows(upsert(target, updates))
    assert 100 < candidate_counts[0] < 500


def test_append_new_does_not_broadcast_existing_rows(spark, out, monkeypatch, capsys):
    table = Table(spark, out, "batch string, id bigint")
    original_append = Table.append
    batch_df = spark.range(100).select(F.lit("a").alias("batch"), "id")
    table.append(batch_df.filter("id % 3 = 0"))

    def explain_and_append(self, new_rows):
        new_rows.explain()
        original_append(self, new_rows)

    monkeypatch.setattr(Table, "append", explain_and_append)
    table.append_new(batch_df, ["batch", "id"])
    assert re.findall(r"(\w+Join) .*LeftAnti", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]
    assert rows(table.read()) == rows(batch_df)


@pytest.mark.parametrize("small_dimension", [True, False])
def test_catalog_refresh_avoids_unnecessary_shuffle(
    spark, out, monkeypatch, small_dimension
):
    if not small_dimension:
        monkeypatch.setattr("tillhouse.plans.warehouse._SMALL_DIMENSION_BYTES", 0)

    def make_catalog_df(hour, **names):
        products = enumerate(names.items())
        return make_df(
            spark,
            [(n, *p, "Hogar", "9", timestamp_at(hour), "c") for n, p in products],
            CATALOG_DDL,
        )

    sales = bronze(spark, {}, {"id_cliente": "C002"}, {"id_producto": "P002"})
    warehouse = Warehouse(spark, out)
    original_write = Table._write
    shuffled = []
    warehouse.load(make_catalog_df(0, P001="Vieja"), sales)
    before = warehouse.sale_status(sales, lasting=True).withColumnRenamed(
        "status", "before"
    )

    def spy_write(table, df, *args, **kwargs):
        if table is warehouse.fact:
            shuffled.extend(rows(df.select("id_producto")))
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", spy_write)
    warehouse.refresh_catalog(make_catalog_df(1, P001="Lupa", P002="Atril"))
    assert shuffled == (
        [("P002",)] if small_dimension else [("P001",), ("P001",), ("P002",)]
    )
    after = warehouse.sale_status(before, "before")
    assert rows(after.select("row_id", "before", "status", "nombre")) == [
        (1, "fact", "fact", "Lupa"),
        (2, "fact", "fact", "Lupa"),
        (3, "unknown_product", "fact", "Atril"),
    ]


@pytest.fixture
def pages_per_task(monkeypatch) -> list[int]:
    """Record the page count per search task, with tasks sized for about five ``long_pages``."""
    original_postings, counts = search._postings, []

    def spy_postings(documents):
        postings_df = original_postings(documents)
        page_tasks = postings_df.select(
            "slug", F.spark_partition_id().alias("task")
        ).distinct()
        counts.extend(count for _, count in rows(page_tasks.groupBy("task").count()))
        return postings_df

    monkeypatch.setattr(search, "_TASK_BYTES", 2_000, raising=False)
    monkeypatch.setattr(search, "_postings", spy_postings)
    return counts


@pytest.fixture
def long_pages(spark):
    """Return forty 400-byte pages per core."""
    return spark.range(40 * spark.sparkContext.defaultParallelism).selectExpr(
        "format_string('p%05d', id) AS slug",
        "'Nota' AS title",
        "repeat('uno ', 99) || 'dos' AS body",
        "false AS draft",
    )


def test_search_task_count_scales_with_text_size(spark, long_pages, pages_per_task):
    searches = make_df(spark, [(1, "do un")], SITE_DATASETS["site_searches"])
    hits = search.search_by_words(search.build_search_documents(long_pages), searches)
    assert rows(hits) == [(1, n + 1, f"p{n:05}", "content") for n in range(8)]
    assert max(pages_per_task) < 25


def test_snippet_task_count_scales_with_text_size(spark, long_pages, pages_per_task):
    searches = make_df(spark, [(1, "do")], SITE_DATASETS["site_searches"])
    snippets = search.build_search_snippets(long_pages, searches)
    assert rows(snippets) == [
        (1, f"p{n:05}", 70, 1, f"...{'uno ' * 59}dos") for n in range(8)
    ]
    assert max(pages_per_task) < 25


def test_snippet_task_count_scales_with_search_count(spark, long_pages, monkeypatch):
    original_top_per_group = search.top_per_group
    counts = []

    def spy_top_per_group(matches_df, *args):
        partition_sizes = matches_df.groupBy(F.spark_partition_id()).count()
        counts.extend(count for _, count in rows(partition_sizes))
        return original_top_per_group(matches_df, *args)

    monkeypatch.setattr(search, "_TASK_ROWS", 300, raising=False)
    monkeypatch.setattr(search, "top_per_group", spy_top_per_group)
    body = "a b c d e f g h"
    queries = [" ".join(pair) for pair in permutations(body.split(), 2)]
    searches = make_df(spark, list(enumerate(queries)), SITE_DATASETS["site_searches"])
    snippets = search.build_search_snippets(
        long_pages.withColumn("body", F.lit(body)), searches
    )
    assert_rows(
        snippets,
        [
            (query_id, f"p{n:05}", 0, 2, body)
            for query_id in range(len(queries))
            for n in range(8)
        ],
    )
    assert max(counts) < 25 * len(queries)


def test_search_requires_all_terms_and_ranks_by_first_term_not_rarest(spark):
    pages = [
        ("a", "raro y uno"),
        ("b", "uno y raro"),
        (None, "y uno raro"),
        ("c", "raro"),
    ]
    pages += [("d", "uno"), ("d", "uno"), ("e", "uno")]
    documents = make_df(spark, pages, "slug string, text string").withColumn(
        "title", F.lit("Nota")
    )
    searches = make_df(
        spark, [(1, "un raro"), (2, "uno nada")], SITE_DATASETS["site_searches"]
    )
    assert_rows(
        search.search_by_words(documents, searches),
        [(1, 1, "b", "content"), (1, 2, None, "content"), (1, 3, "a", "content")],
    )
