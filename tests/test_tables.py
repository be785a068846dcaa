"""Tests for stored tables: merges, partition pruning, SQL views and exports."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, rows
from tests.samples import bronze, make_df, make_sale, stored
from tillhouse.plans import maintenance
from tillhouse.sales import tables
from tillhouse.sales.metrics import DAILY_SALES_VIEW, daily_totals
from tillhouse.sales.rules import basic_rules
from tillhouse.sources.catalog import Database
from tillhouse.sources.exports import format_markdown_table, write_csv
from tillhouse.sources.table import Table
from tillhouse.streaming.changes import CHANGE_DDL

JANUARY = "2025-01-31"
FEBRUARY = "2025-02-01"
MARCH = "2025-03-15"


@pytest.fixture(params=list(tables.Grain))
def table(request, spark, out):
    sales = [make_sale(JANUARY, name, 1, hour=5) for name in "abc"]
    sales += [make_sale(FEBRUARY, "a", None), make_sale(MARCH, "a", 1)]
    empty_table = tables.sales_table(spark, f"{out}/ventas", grain=request.param)
    return tables.import_sales(empty_table, stored(spark, *sales))


def list_data_files(table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


@pytest.fixture(params=["few updates", "many updates"])
def either_merge_plan(request, monkeypatch):
    if request.param == "many updates":
        monkeypatch.setattr("tillhouse.sources.table.FEW_UPDATES", 0)


@pytest.mark.usefixtures("either_merge_plan")
def test_upsert_applies_only_strictly_newer_rows_and_is_idempotent(spark, table):
    hours = {"a": 6, "b": 5, "c": 4, "d": 0}
    updates = stored(
        spark, *[make_sale(JANUARY, name, 9, hour) for name, hour in hours.items()]
    )
    for _ in range(2):
        files_before = list_data_files(table)
        maintenance.upsert_sales(table, updates)
        assert len(files_before & list_data_files(table)) == 2
        january_sales = table.read().filter(F.col("fecha") == JANUARY)
        assert_rows(
            january_sales.select("id_cliente", "unidades", "action"),
            [
                ("a", 9, "updated"),
                ("b", 1, "kept"),
                ("c", 1, "kept"),
                ("d", 9, "inserted"),
            ],
        )


def test_failed_merge_leaves_table_unchanged(spark, table):
    def failing_merge(existing, updates):
        return existing.withColumn(
            "action", F.when(F.month("fecha") == 3, F.raise_error("stop"))
        )

    rows_before = rows(table.read())
    with pytest.raises(Exception, match="stop"):
        table.merge(
            stored(spark, make_sale(JANUARY, "a", 1), make_sale(MARCH, "a", 1)),
            failing_merge,
        )
    assert_rows(table.read(), rows_before)


@pytest.mark.parametrize(
    "partitions", [{}, {"odd": "id % 2"}], ids=["whole", "partitioned"]
)
def test_failed_replace_leaves_table_unchanged(spark, out, partitions):
    ddl = ", ".join(f"{name} bigint" for name in ["id", *partitions])
    id_table = Table(
        spark, out, ddl, {name: F.expr(value) for name, value in partitions.items()}
    )
    id_table.replace(spark.range(5))
    with pytest.raises(Exception, match="stop"):
        id_table.replace(spark.range(9).filter("assert_true(id < 8, 'stop') IS NULL"))
    assert_rows(id_table.read().select("id"), zip(range(5)))
    id_table.replace(id_table.read().filter("id % 2 = 0"))
    assert_rows(id_table.read().select("id"), zip([0, 2, 4]))


def test_interrupted_partition_swap_is_recovered_exactly_once(spark, table):
    # Simulate a crash: January's old files are deleted, and its new ones are still in staging.
    january_dir = min(list_data_files(table)).parent
    staging_dir = Path(table.path, ".spark-staging-killed")
    staged_partition = staging_dir / january_dir.relative_to(table.path)
    staged_partition.parent.mkdir(parents=True)
    january_dir.rename(staged_partition)
    (staging_dir / "_SUCCESS").touch()
    assert table.read().count() == 2

    for name in "de":
        maintenance.upsert_sales(table, stored(spark, make_sale(JANUARY, name, 1)))
    customers = table.read().filter(F.col("fecha") == JANUARY).select("id_cliente")
    assert_rows(customers, zip("abcde"))


def test_uncommitted_output_of_interrupted_append_is_not_published(spark, out):
    table = Table(spark, out, "id bigint")
    batch = spark.range(3)
    # Simulate a crash between the task commit and the job commit.
    batch.write.parquet(f"{out}/_temporary/0/task_202601010000_0001_m_000000")
    table.append_new(batch, ["id"])
    assert_rows(table.read(), zip(range(3)))


def test_existing_table_keeps_its_partition_layout(spark, table):
    for grain in tables.Grain:
        reopened = tables.sales_table(spark, table.path, grain=grain, buckets=4)
        assert list(reopened.partitions) == list(table.partitions)


def test_compaction_rewrites_only_partitions_over_file_limit(spark, table):
    for name in "xy":
        table.append(
            stored(spark, make_sale(MARCH, name, 1)).withColumn("action", F.lit("kept"))
        )
    rows_before = rows(table.read())
    files_before = list_data_files(table)
    table.compact(max_files=2)
    assert_rows(table.read(), rows_before)
    assert (
        len(list_data_files(table)),
        len(files_before & list_data_files(table)),
    ) == (3, 2)


def test_incremental_load_applies_lookback_window(spark, table):
    checked = basic_rules().check(
        bronze(spark, {"fecha": "2025-03-13"}, {"fecha": "2025-03-14"})
    )
    maintenance.load_from_last_date(table, checked, look_back_days=1)
    assert_rows(
        table.read().filter("action = 'inserted'").select("fecha"),
        [(date(2025, 3, 14),)],
    )


@pytest.mark.usefixtures("either_merge_plan")
def test_deleting_entire_partition_empties_it_in_silver_and_gold(spark, table, out):
    gold = tables.daily_gold_table(spark, f"{out}/gold")
    gold.replace(daily_totals(table.read()))
    files_before = list_data_files(gold)
    changes = make_df(
        spark, [(1, "delete", *make_sale(FEBRUARY, "a", None))], CHANGE_DDL
    )
    for _ in range(2):
        maintenance.apply_change_feed(table, changes)
        maintenance.refresh_gold_days(gold, table, changes)
        assert table.read().count() == 4
        assert_rows(gold.read().select("month", "lineas"), [(1, 3), (3, 1)])
    assert len(files_before & list_data_files(gold)) == 2


def test_read_date_range_prunes_partitions(table):
    # Corrupt March's file so the read fails unless that partition is pruned.
    max(list_data_files(table)).write_text("not parquet")
    assert (
        len(rows(tables.read_date_range(table, date(2024, 12, 1), date(2025, 2, 1))))
        == 4
    )


def test_replace_removes_all_existing_rows(spark, table, settings_for_test):
    settings_for_test({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    tables.import_sales(table, stored(spark, make_sale(MARCH, "z", 1)))
    assert_rows(table.read().select("id_cliente"), [("z",)])


def test_missing_table_reads_as_empty(spark, out):
    missing = tables.sales_table(spark, out)
    assert missing.read().isEmpty() and missing.read().columns == missing.schema.names
    assert maintenance.last_sale_date(missing) is None


def test_view_reflects_table_updates(spark, table, out):
    def count_sales_lines() -> int:
        database = Database.create(spark, out)
        database.add_tables(table)
        database.add_view("diarias", DAILY_SALES_VIEW, table.name)
        return database.read("diarias").agg(F.sum("lineas")).first()[0]

    assert count_sales_lines() == 5
    new_sales = stored(
        spark, make_sale(JANUARY, "d", 1), make_sale("2026-01-01", "d", 1)
    )
    maintenance.upsert_sales(table, new_sales)
    assert count_sales_lines() == 7


def test_empty_csv_export_includes_header(spark, out):
    write_csv(make_df(spark, [], "a string, b string"), out)
    assert [path.read_text() for path in Path(out).glob("*.csv")] == ["a,b\n"]


def test_markdown_table_escapes_cell_values(spark):
    df = make_df(spark, [("a|b\nc", None)], "x string, y int")
    assert list(format_markdown_table(df)) == [
        "| x | y |",
        "| --- | --- |",
        r"| a\|b c | — |",
    ]
    assert list(format_markdown_table(df.limit(0))) == ["_(sin datos)_"]
