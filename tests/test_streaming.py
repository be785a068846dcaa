"""Streaming tests for late data, duplicate deliveries and crash recovery, on synthetic events."""

import json
import os
import time
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.samples import HEADER, timestamp_at, make_df, make_sale, stored, write_files
from tillhouse import cli
from tillhouse.plans.drop_etl import load_new_files
from tillhouse.plans.lake import SalesLake
from tillhouse.sales import rules, tables
from tillhouse.sources.table import Table
from tillhouse.streaming import events
from tillhouse.streaming.changes import CHANGE_DDL, apply_change_stream, read_changes
from tillhouse.streaming.drops import ingest_drops
from tillhouse.streaming.runner import Schedule

DAY = "2025-03-01"
HOURS_PER_YEAR = 24 * 365


def make_event(
    event_id: int, hour: float, units: object, customer="C1", product="P1"
) -> tuple:
    payload = {
        "fecha": DAY,
        "id_cliente": customer,
        "id_producto": product,
        "unidades": units,
    }
    return event_id, timestamp_at(hour), json.dumps(payload | {"precio_unitario": 10})


FIRST_BATCH = [
    make_event(1, HOURS_PER_YEAR, 5),
    make_event(2, 0, 1, "C2"),
    make_event(2, 0, 1, "C2"),
    (3, timestamp_at(0), None),
]
SECOND_BATCH = [
    make_event(4, 0, 7),
    make_event(5, 0, 2, "C2"),
    make_event(6, 1, 0, "C2"),
    *FIRST_BATCH[1:],
]


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


@pytest.fixture
def schedule(tmp_path) -> Schedule:
    return Schedule(str(tmp_path / "checkpoint"))


@pytest.fixture
def deliver(spark, inbox):
    def write_batch(rows: list[tuple], ddl: str = events.EVENT_DDL) -> None:
        make_df(spark, rows, ddl).coalesce(1).write.mode("append").parquet(str(inbox))

    return write_batch


@pytest.fixture
def crash_after_merge(monkeypatch):
    """Return a stream runner that fails the micro-batch after its first merge, before commit."""
    original_merge = Table.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise RuntimeError("crash")

    def run(start_query) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(Table, "merge", merge_then_fail)
            start_query().awaitTermination()

    return run


@pytest.mark.parametrize(
    ("within", "kept"), [(None, [1, 2, 3, 4, 5, 6]), ("1 day", [1, 2, 3])]
)
def test_deduplicates_redelivered_events(
    spark, inbox, deliver, schedule, out, within, kept
):
    lake = events.EventLake(spark, out)
    stream = events.read_events(spark, str(inbox))
    for batch in (FIRST_BATCH, SECOND_BATCH):
        deliver(batch)
        events.store_unique_events(stream, lake, schedule, within).awaitTermination()
    assert_rows(lake.events.read().select("event_id"), zip(kept))


def test_reads_files_regardless_of_age(spark, inbox, deliver, schedule, out):
    lake = events.EventLake(spark, out)
    stream = events.read_events(spark, str(inbox))
    for event_id in (1, 2):
        deliver([make_event(event_id, 0, 1)])
        for path in inbox.iterdir() if event_id == 2 else ():
            os.utime(path, (1, 1))
        events.store_unique_events(stream, lake, schedule).awaitTermination()
    assert_rows(lake.events.read().select("event_id"), [(1,), (2,)])


def test_silver_gold_and_dead_letters_recover_after_crash(
    spark, inbox, deliver, out, crash_after_merge
):
    lake = events.EventLake(spark, out)
    stream = events.read_events(spark, str(inbox))
    schedule = Schedule(f"{out}/checkpoints/web")

    deliver(FIRST_BATCH)
    cli.main(["web", str(inbox), out])
    assert_rows(lake.gold.read().select("importe_total"), [(60,)])

    deliver(SECOND_BATCH)
    crash_after_merge(
        lambda: events.upsert_silver(stream, lake, rules.basic_rules(), schedule)
    )
    cli.main(["web", str(inbox), out])
    assert_rows(
        lake.silver.read().select("id_cliente", "event_id"), [("C1", 1), ("C2", 5)]
    )
    assert_rows(lake.gold.read().drop("year", "month"), [(date(2025, 3, 1), 70, 7, 2)])
    dead_letters = lake.dead_letters.read().select("event_id", "_reason")
    assert_rows(dead_letters, [(3, rules.CORRUPT_RECORD), (6, rules.UNITS_ZERO)])


def test_running_stream_rejects_unknown_products(spark, inbox, deliver, schedule, out):
    lake = events.EventLake(spark, out)
    stream = events.read_events(spark, str(inbox), 1)
    ddl = "id_producto string, nombre string, categoria string, precio_lista decimal(14,4)"
    dimension = make_df(spark, [("P1", "Lupa", "Óptica", Decimal(99))], ddl)
    query = events.load_fact(
        stream, lake, dimension, Schedule(schedule.checkpoint, "0 seconds")
    )
    try:
        deliver([make_event(1, 1, 2), make_event(2, 0, 1, product="P2")])
        deliver([make_event(3, 0, 9)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(lake.fact.read().select("categoria", "importe"), [("Óptica", 20)])
    assert_rows(lake.dead_letters.read().select("_reason"), [(rules.PRODUCT_UNKNOWN,)])


def test_stream_compacts_appended_files(spark, inbox, deliver, schedule, out):
    lake = events.EventLake(spark, out)
    stream = events.read_events(spark, str(inbox), 1)
    for event_id in range(9):
        deliver([(event_id, timestamp_at(0), None)])
    with_compaction = Schedule(schedule.checkpoint, compact_every=9)
    events.route_dead_letters(
        stream, lake, rules.basic_rules(), with_compaction
    ).awaitTermination()
    assert_rows(lake.dead_letters.read().select("event_id"), zip(range(9)))
    assert len(lake.dead_letters.read().inputFiles()) == 1


def test_rates_count_deliveries_and_unique_events_separately(
    spark, inbox, deliver, schedule, out
):
    lake = events.EventLake(spark, out)
    stream = events.read_events(spark, str(inbox))
    for batch, first_day_stats in [
        (FIRST_BATCH, (3, 2, 1, 50.0)),
        (SECOND_BATCH, (9, 5, 2, 40.0)),
    ]:
        deliver(batch)
        query = events.monitor_quarantine_rate(
            stream, lake, rules.basic_rules(), schedule
        )
        query.awaitTermination()
        expected = [
            (timestamp_at(0).date(), *first_day_stats),
            (timestamp_at(HOURS_PER_YEAR).date(), 1, 1, 0, 0.0),
        ]
        assert_rows(lake.rates.read(), expected)


def test_late_change_does_not_restore_deleted_sale(
    spark, inbox, deliver, schedule, out, crash_after_merge
):
    sales = stored(spark, *[make_sale(DAY, name, 1, hour=99) for name in "abc"])
    table = tables.import_sales(tables.sales_table(spark, out), sales)

    def start_query():
        return apply_change_stream(read_changes(spark, str(inbox)), table, schedule)

    newer = [
        (1, "delete", *make_sale(DAY, "a", None, 5)),
        (2, "change", *make_sale(DAY, "b", 2, 5)),
    ]
    older = [
        (3, "add", *make_sale(DAY, "a", 3, 4)),
        (4, "delete", *make_sale(DAY, "b", None, 4)),
    ]
    deliver(newer, CHANGE_DDL)
    start_query().awaitTermination()
    deliver([*older, (5, "change", *make_sale(DAY, "d", 4))], CHANGE_DDL)
    crash_after_merge(start_query)
    start_query().awaitTermination()
    assert_rows(
        table.read().select("id_cliente", "unidades"), [("b", 2), ("c", 1), ("d", 4)]
    )


def test_change_stream_updates_sales_lake_silver_table(spark, inbox, deliver, out):
    silver = SalesLake(spark, out).silver
    extra_columns = {"nombre_producto": F.lit("Lupa"), "_source_file": F.lit("a.csv")}
    sales = stored(spark, make_sale(DAY, "a", 1), make_sale(DAY, "b", 1))
    tables.import_sales(silver, sales.withColumns(extra_columns))
    deliver(
        [
            (1, "delete", *make_sale(DAY, "a", None)),
            (2, "change", *make_sale(DAY, "b", 2)),
        ],
        CHANGE_DDL,
    )
    cli.main(["changes", str(inbox), out])
    cli.main(["compact", out])
    changed = silver.read().select("id_cliente", "importe", *extra_columns)
    assert_rows(changed, [("b", 20, "Lupa", "a.csv")])


def test_micro_batch_rewrites_only_changed_buckets(spark, inbox, deliver, out):
    def ingest_and_list_rewrites(batch: list[tuple]) -> list[str]:
        files_before = set(Path(out).rglob("*.parquet"))
        deliver(batch)
        cli.main(["web", str(inbox), out, "--grain", "day", "--buckets", "4"])
        changed_folders = {
            path.parent for path in files_before ^ set(Path(out).rglob("*.parquet"))
        }
        return sorted(folder.relative_to(out).parts[0] for folder in changed_folders)

    sales = [
        *[make_event(i, 1, 1, f"C{i}") for i in range(40)],
        (40, timestamp_at(0), None),
    ]
    assert ingest_and_list_rewrites(sales).count("web_ventas") == 4
    assert ingest_and_list_rewrites([*sales, make_event(41, 0, 9, "C7")]) == []
    assert ingest_and_list_rewrites([*sales, make_event(42, 2, 9, "C7")]) == [
        "web_ventas",
        "web_ventas_diarias",
    ]
    assert_rows(
        events.EventLake(spark, out).gold.read().select("unidades", "lineas"),
        [(48, 40)],
    )


def test_hidden_files_are_ingested_when_no_visible_files_arrive(
    spark, inbox, schedule, out, monkeypatch
):
    monkeypatch.setattr("tillhouse.streaming.drops.HIDDEN_POLL_SECONDS", 0.1)
    lake = SalesLake(spark, out)
    strict_rules = rules.strict_rules()
    write_files(inbox, {"_late.csv": f"{HEADER}\n{DAY},C001,P001,,1,1"})
    ingest_drops(lake, str(inbox), strict_rules, schedule).awaitTermination()
    assert lake.silver.read().count() == 1

    query = ingest_drops(
        lake, str(inbox), strict_rules, Schedule(schedule.checkpoint, "0 seconds")
    )
    try:
        write_files(inbox, {"later.tmp": f"{HEADER}\n{DAY},C002,P001,,1,1"})
        (inbox / "later.tmp").rename(inbox / ".later.csv")
        deadline = time.monotonic() + 120
        while lake.ledger.read().count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        lake.silver.read().select("_source_file"), [("_late.csv",), (".later.csv",)]
    )


def test_deduplication_keeps_latest_file_at_microsecond_precision(spark, inbox, out):
    for name, mtime_ns in [("a.csv", 2000), ("b.csv", 1000)]:
        write_files(inbox, {name: f"{HEADER}\n{DAY},C001,P001,,1,1"})
        os.utime(inbox / name, ns=(mtime_ns, mtime_ns))
    cli.main(["watch", str(inbox), out])
    silver = SalesLake(spark, out).silver.read()
    assert_rows(
        silver.select("_source_file", F.unix_micros("_ingest_ts")), [("a.csv", 2)]
    )


def test_handles_out_of_order_files(spark, inbox, out, crash_after_merge):
    lake = SalesLake(spark, out)
    schedule = Schedule(f"{out}/checkpoints/watch")

    def write_sales_file(name: str, units: int, hour: float) -> None:
        write_files(
            inbox, {name: f"{HEADER}\n{DAY},C001,P001,,{units},1\nroto\n"}, hour
        )

    write_sales_file("b 50%+.csv", 2, HOURS_PER_YEAR)
    write_sales_file("sub/z.csv", 8, HOURS_PER_YEAR)
    cli.main(["watch", str(inbox), out])
    write_sales_file("a.csv", 1, HOURS_PER_YEAR)
    write_sales_file("z.csv", 3, 0)
    write_sales_file("z.csv.tmp", 9, HOURS_PER_YEAR)
    crash_after_merge(
        lambda: ingest_drops(lake, str(inbox), rules.strict_rules(), schedule)
    )
    cli.main(["watch", str(inbox), out])

    assert_rows(
        lake.silver.read().select("unidades", "_source_file"), [(2, "b 50%+.csv")]
    )
    assert (lake.bronze.read().count(), lake.quarantine.read().count()) == (6, 3)


def test_switching_between_batch_and_streaming_does_not_reload_files(spark, inbox, out):
    lake = SalesLake(spark, out)
    strict_rules = rules.strict_rules()

    def write_sales_files(*names: str) -> None:
        write_files(
            inbox, dict.fromkeys(names, f"{HEADER}\n{DAY},C001,P001,,1,1\nroto\n")
        )

    write_sales_files("a.csv")
    assert (
        load_new_files(lake, str(inbox), timestamp_at(HOURS_PER_YEAR), strict_rules)
        == 1
    )
    write_sales_files("b 10:30.csv", "_c.csv")
    cli.main(["watch", str(inbox), out])
    assert (
        load_new_files(lake, str(inbox), timestamp_at(HOURS_PER_YEAR), strict_rules)
        == 0
    )
    counts = lake.file_counts().select("_source_file", "bronce", "cuarentena")
    assert_rows(counts, [(name, 2, 1) for name in ("a.csv", "b 10:30.csv", "_c.csv")])
