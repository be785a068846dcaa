"""End-to-end tests of batch jobs on small inputs. All sales, valid and invalid, are synthetic."""

import csv
import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.compare import assert_rows, rows
from tests.samples import (
    CATALOG_DDL,
    HEADER,
    timestamp_at,
    bronze,
    make_df,
    write_files,
)
from tillhouse import cli
from tillhouse.plans.bronze_etl import (
    create_bronze_lake,
    replay_quarantine,
    run_bronze_etl,
)
from tillhouse.plans.drop_etl import load_new_files, run_sales_etl
from tillhouse.plans.history import SaleHistory
from tillhouse.plans.lake import SalesLake
from tillhouse.plans.staged import StagedChain
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sales import rules
from tillhouse.sales.cleaning import unpack_quarantine_rows
from tillhouse.sales.schema import SALE_RAW_COLUMNS
from tillhouse.sources.drops import build_drop_manifest, list_drops

LANDING_FILES = {
    "b.csv": f"{HEADER}\n"
    "2025-01-03,C001,P001,Lupa,1,10\n"
    "2025-01-03,C002,P001,Lupa,1,10\n"
    '01/03/2025, C002,P001,Lupa,2,"12,5"\n'
    "2025-01-03,C002,P001,Lupa,-1,10\n"
    "2025-02-03,c003,P002,Atril,1,200\n"
    "sobran,,,,,,celdas\n",
    "a.jsonl": '{"fecha":"2025-01-03","id_cliente":"C001","id_producto":"P001",'
    '"nombre_producto":"Lupa","unidades":3,"precio_unitario":10}\n{"fecha":',
    "vacío.csv": "",
}
EXPECTED_COUNTS = [
    ("b.csv", 6, 1, 3, 2),
    ("a.jsonl", 2, 1, 1, 0),
    ("vacío.csv", 0, 0, 0, 0),
]
EXPECTED_SILVER = [("C001", 30, "a.jsonl"), ("C002", 25, "b.csv")]


class Stopped(Exception):
    pass


@pytest.fixture
def drops(tmp_path) -> str:
    return write_files(tmp_path / "drops", LANDING_FILES)


def silver(lake: SalesLake):
    return lake.silver.read().select("id_cliente", "importe", "_source_file")


def read_csv_rows(directory: str) -> list[dict]:
    files = Path(directory).rglob("*.csv")
    return [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]


def get_file_mtimes(directory: str) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_etl_writes_all_layers_and_rerun_is_noop(spark, drops, out):
    cli.main(["etl", drops, out, "--run-time", "2026-01-01", "--database", "tienda"])
    lake = SalesLake(spark, out, database="tienda")
    assert_rows(silver(lake), EXPECTED_SILVER)
    assert_rows(lake.file_counts(), EXPECTED_COUNTS)
    assert_rows(spark.table("tienda.ventas_diarias"), [(date(2025, 1, 3), 55, 2, 2)])
    assert spark.table("tienda.raw_ventas").count() == 8
    assert spark.read.parquet(lake.snapshot_path).count() == 2
    assert sorted(
        (row["_reason"], row["_line"]) for row in read_csv_rows(lake.rejects_path)
    ) == [
        (rules.CUSTOMER_MALFORMED, ""),
        (rules.CORRUPT_RECORD, "sobran,,,,,,celdas"),
        (rules.CORRUPT_RECORD, '{"fecha":'),
        (rules.UNITS_NEGATIVE, ""),
    ]
    report = Path(lake.report_path).read_text()
    for line in [
        "| P001 | Lupa | 55.00 | 100% |",
        "| 2025-01-03 | 55.00 | 2 |",
        "| bronce | 8 |",
    ]:
        assert line in report

    mtimes_before = get_file_mtimes(out)
    run_sales_etl(spark, drops, lake, timestamp_at(9))
    assert get_file_mtimes(out) == mtimes_before


@pytest.mark.parametrize("last_step", ["bronze", "quarantine", "silver", "report"])
def test_rerun_completes_interrupted_run(spark, drops, out, last_step):
    def inject_failure(step: str) -> None:
        if step == last_step:
            raise Stopped

    with pytest.raises(Stopped):
        run_sales_etl(spark, drops, out, timestamp_at(0), on_step=inject_failure)
    assert SalesLake(spark, out).ledger.read().isEmpty()
    lake = run_sales_etl(spark, drops, out, timestamp_at(1))
    assert_rows(lake.file_counts(), EXPECTED_COUNTS)
    assert_rows(silver(lake), EXPECTED_SILVER)


@pytest.mark.parametrize("step", ["store_rejected", "upsert_silver", "export_snapshot"])
def test_rerun_recovers_from_concurrent_step_failure(
    spark, drops, out, monkeypatch, step
):
    def inject_failure(*args) -> None:
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SalesLake, step, inject_failure)
        run_sales_etl(spark, drops, out, timestamp_at(0))
    lake = run_sales_etl(spark, drops, out, timestamp_at(1))
    assert_rows(lake.file_counts(), EXPECTED_COUNTS)
    assert spark.read.parquet(lake.snapshot_path).count() == len(EXPECTED_SILVER)


def test_etl_runs_on_unmounted_filesystem(spark, drops, out, unmounted):
    run_sales_etl(spark, unmounted(drops), unmounted(out), timestamp_at(0))
    write_files(Path(drops), {"_c.csv": f"{HEADER}\n2025-01-03,C001,P001,,1,7"})
    lake = run_sales_etl(spark, unmounted(drops), unmounted(out), timestamp_at(1))
    assert_rows(silver(lake), [("C001", 7, "_c.csv"), EXPECTED_SILVER[1]])


def test_file_batching_does_not_affect_deduplication(spark, drops, out, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.files.FILES_PER_BATCH", 1)
    lake = SalesLake(spark, out)
    assert load_new_files(lake, drops, timestamp_at(0), rules.strict_rules()) == 3
    assert_rows(lake.file_counts(), EXPECTED_COUNTS)


def test_reloads_file_modified_within_same_millisecond(spark, tmp_path, out):
    lake = SalesLake(spark, out)
    landing_dir = tmp_path / "drops"
    for units in (1, 2):
        write_files(
            landing_dir, {"a.csv": f"{HEADER}\n2025-01-03,C001,P001,,{units},1"}
        )
        os.utime(landing_dir / "a.csv", ns=(units * 1000, units * 1000))
        assert (
            load_new_files(
                lake, str(landing_dir), timestamp_at(units), rules.strict_rules()
            )
            == 1
        )
    (batch_id,) = (
        build_drop_manifest(list_drops(spark, str(landing_dir)))
        .select("_batch_id")
        .first()
    )
    assert_rows(lake.silver.read().select("unidades", "_batch_id"), [(2, batch_id)])


def test_etl_refreshes_report_after_unpublished_loads(spark, drops, out):
    lake = run_sales_etl(spark, drops, out, timestamp_at(0))
    write_files(Path(drops), {"c.csv": f"{HEADER}\n2025-01-03,C009,P001,,1,45"})
    load_new_files(lake, drops, timestamp_at(1), rules.strict_rules())
    run_sales_etl(spark, drops, out, timestamp_at(2))
    assert spark.read.parquet(lake.snapshot_path).count() == 3
    assert "| Ingresos | 100.00 € |" in Path(lake.report_path).read_text()


def test_etl_applies_label_pattern_and_price_cap_options(spark, drops, out):
    options = ["--customer-pattern", "[Cc][0-9]+", "--price-cap", "12.5"]
    cli.main(["etl", drops, out, "--label", "enero", *options])
    mtimes_before = get_file_mtimes(out)
    lake = SalesLake(spark, out)
    cli.main(["etl", drops, out, "--label", "otra", *options])
    assert get_file_mtimes(out) == mtimes_before
    assert_rows(
        lake.load_summary(cap=12.5, labels=["otra"]),
        [("enero", 3, 8, 3, 3, 255, 55, 1), ("otra", 0, 0, 0, 0, 0, 0, 0)],
    )
    assert "las 1 líneas de más de 12.5 €" in Path(lake.report_path).read_text()
    cli.main(["etl", drops, out, "--price-cap", "11"])
    assert "las 2 líneas de más de 11 €" in Path(lake.report_path).read_text()


def test_history_adds_versions_without_renumbering(spark, drops, out):
    cli.main(["load", drops, out, "--run-time", "2026-01-01"])
    cli.main(["history", out])
    write_files(Path(drops), {"a.csv": f"{HEADER}\n2025-01-03,C001,P001,,3.0,10"})
    cli.main(["load", drops, out, "--run-time", "2026-01-02"])
    cli.main(["history", out])
    mtimes_before = get_file_mtimes(out)
    cli.main(["history", out])
    assert get_file_mtimes(out) == mtimes_before
    versions = SaleHistory(SalesLake(spark, out)).versions.read()
    assert_rows(
        versions.select("id_cliente", "version", "_source_file", "kind", "replaced_at"),
        [
            ("C001", 1, "b.csv", "first", timestamp_at(0)),
            ("C001", 2, "a.jsonl", "correction", timestamp_at(24)),
            ("C001", 3, "a.csv", "repeat", None),
            ("C002", 1, "b.csv", "first", timestamp_at(0)),
            ("C002", 2, "b.csv", "correction", None),
        ],
    )


def test_cli_runs_queries_by_name(spark, sample_dir, out):
    cli.main(["query", "top_products_capped", sample_dir, out])
    cli.main(["query", "weekly_executive_report", sample_dir, out])
    assert spark.read.parquet(f"{out}/top_products_capped").count() == 5
    assert "frente a la semana anterior" in Path(out, "semana.md").read_text()


def test_empty_input_produces_empty_layers_and_zero_totals(spark, tmp_path, out):
    lake = run_sales_etl(spark, str(tmp_path), out, timestamp_at(0))
    assert lake.register().read("ventas_diarias").isEmpty()
    (rejects_file,) = Path(lake.rejects_path).glob("*.csv")
    assert (
        rejects_file.read_text().startswith(HEADER)
        and read_csv_rows(lake.rejects_path) == []
    )
    report = Path(lake.report_path).read_text()
    assert "| Ingresos | 0.00 € |" in report and "_(sin datos)_" in report


def test_only_new_and_changed_files_are_loaded(spark, drops, out):
    lake = SalesLake(spark, out)
    rule_set = rules.strict_rules()
    assert load_new_files(lake, drops, timestamp_at(0), rule_set) == 3
    next_files = {
        "b.csv": LANDING_FILES["b.csv"],
        "c.csv": f"{HEADER}\n2025-03-01,C009,P001,,1,1",
    }
    write_files(Path(drops), next_files, hour=1)
    assert load_new_files(lake, drops, timestamp_at(1), rule_set) == 2
    assert load_new_files(lake, drops, timestamp_at(2), rule_set) == 0
    assert_rows(
        silver(lake),
        [("C001", 10, "b.csv"), ("C002", 25, "b.csv"), ("C009", 1, "c.csv")],
    )
    assert lake.bronze.read().count() == 15


def test_replay_moves_repaired_rows_from_quarantine_to_silver(spark, drops, out):
    cli.main(["load", drops, out])
    cli.main(["replay", out])
    lake = SalesLake(spark, out)
    assert_rows(silver(lake), [*EXPECTED_SILVER, ("C003", 200, "b.csv")])
    second_replay_df = replay_quarantine(lake, rules.strict_rules()).select(
        "outcome", "_reason"
    )
    corrupt_row = ("rejected", rules.CORRUPT_RECORD)
    assert_rows(
        second_replay_df, [corrupt_row, corrupt_row, ("rejected", rules.UNITS_NEGATIVE)]
    )


def test_quarantine_preserves_raw_values_and_is_idempotent(spark, out):
    raw_date, raw_name = " 2025-13-01\t", '5" ñ'
    invalid_row = {
        "fecha": raw_date,
        "id_cliente": "",
        "nombre_producto": raw_name,
        "unidades": None,
    }
    raw_df = bronze(spark, invalid_row, invalid_row, {})
    lake = create_bronze_lake(spark, out)
    for _ in range(2):
        run_bronze_etl(lake, raw_df, rules.mask_rules(), timestamp_at(0))
    quarantined_df = unpack_quarantine_rows(lake.quarantine.read()).select(
        *SALE_RAW_COLUMNS
    )
    assert_rows(
        quarantined_df, rows(raw_df.filter("row_id < 3").select(*SALE_RAW_COLUMNS))
    )
    exported = read_csv_rows(lake.rejects_path)
    assert [(row["fecha"], row["nombre_producto"]) for row in exported] == [
        (raw_date, raw_name)
    ] * 2
    assert "_reason" not in exported[0]
    assert lake.silver.read().count() == 1


def test_staged_pipeline_end_to_end(spark, drops, out):
    for _ in range(2):
        cli.main(["staged", drops, out])
    pipeline = StagedChain(spark, out)
    assert_rows(
        pipeline.ingested().select("record_no", "layer", "month", "_reason"),
        [
            (1, "bronze", 1, None),
            (2, "bronze", 1, None),
            (3, "quarantine", None, rules.PRICE_UNREADABLE),
            (4, "quarantine", None, rules.UNITS_NOT_POSITIVE),
            (5, "bronze", 2, None),
            (6, "quarantine", None, rules.CORRUPT_RECORD),
        ],
    )
    (batch_dir,) = Path(out, "exports/rechazos").glob("_batch_id=*")
    assert len(read_csv_rows(batch_dir)) == 3
    (counts,) = read_csv_rows(f"{out}/exports/ultima_carga")
    assert (counts["validas"], counts["invalidas"]) == ("3", "3")
    assert "| Ventas | €220.00 |" in Path(out, "panorama.md").read_text()
    assert "| unidades | 3 | 3 | 1.0 | 0.0 |" in Path(out, "perfil.md").read_text()


def test_warehouse_report_totals_reconcile(spark, out):
    sale_rows = [
        ("2025-01-03", "C001", "P010", None, "2", "12.50"),
        ("2025-01-04", "C002", "P010", None, "1", "12.50"),
        ("2025-01-04", "C001", "P020", None, "3", "8.00"),
        ("2025-01-05", "C003", "P020", None, "1", "8.00"),
        ("2025-01-05", "C004", "P020", None, "1.5", "8.00"),
        ("2025-01-05", "C005", "P030", None, "1", "5"),
    ]
    prices = [
        ("P010", "99"),
        ("P010", "98"),
        ("P020", "1,5"),
        ("P020", "-1"),
        ("P030", "caro"),
    ]
    catalog_rows = [
        (n, product, None, "Papeleria", price, timestamp_at(0), "c")
        for n, (product, price) in enumerate(prices)
    ]
    sales = bronze(spark, *[dict(zip(SALE_RAW_COLUMNS, row)) for row in sale_rows])
    warehouse = Warehouse(spark, out)
    for _ in range(2):
        database = warehouse.load(make_df(spark, catalog_rows, CATALOG_DDL), sales)

    totals = warehouse.write_report(timestamp_at(0)).filter("nivel IN ('total', 'dia')")
    assert_rows(
        totals.select("importe", "transacciones", "unidades"),
        [(Decimal("69.5"), 4, 7), (25, 1, 2), (Decimal("36.5"), 2, 4), (8, 1, 1)],
    )
    assert database.read("ventas_diarias_producto").count() == 4
    reasons = warehouse.rejected_sales.read().select("_reason")
    assert_rows(reasons, [(rules.UNITS_FRACTIONAL,), (rules.PRODUCT_UNKNOWN,)])
    report = Path(warehouse.report_path).read_text()
    for text in [
        "69.50 €",
        "17.38 €",
        "líder: Papeleria",
        "| productos | 2 |",
        "| ventas | 2 |",
    ]:
        assert text in report


def make_catalog_df(spark, hour: float, **names: str):
    catalog_rows = [
        (n, *pair, None, "1", timestamp_at(hour), "c.csv")
        for n, pair in enumerate(names.items())
    ]
    return make_df(spark, catalog_rows, CATALOG_DDL)


def test_reloaded_sale_is_in_either_fact_or_quarantine(spark, out):
    warehouse = Warehouse(spark, out)
    sales = bronze(spark, {})
    for names, expected in [
        ({"P002": "x"}, (0, 1)),
        ({"P001": "x"}, (1, 0)),
        ({}, (0, 1)),
    ]:
        warehouse.load(make_catalog_df(spark, 0, **names), sales)
        assert (
            warehouse.fact.read().count(),
            warehouse.rejected_sales.read().count(),
        ) == expected


def test_catalog_refresh_reprocesses_quarantined_sales_and_renames_products(
    spark, tmp_path, out
):
    new_product_sale = {"id_producto": "P002"}
    other_sales = (
        new_product_sale | {"_ingest_ts": timestamp_at(1)},
        new_product_sale,
        new_product_sale | {"unidades": "-1"},
        {"id_producto": "P003"},
    )
    warehouse = Warehouse(spark, out)
    sales = bronze(spark, {}, *other_sales)
    warehouse.load(make_catalog_df(spark, 0, P001="Vieja"), sales)
    make_catalog_df(spark, 1, P001=None, P002="Atril").write.parquet(
        str(tmp_path / "later")
    )
    mtimes = []
    for _ in range(2):
        cli.main(["catalog", str(tmp_path / "later"), out])
        mtimes.append(
            get_file_mtimes(warehouse.fact.path)
            | get_file_mtimes(warehouse.rejected_sales.path)
        )
    assert mtimes[0] == mtimes[1]
    assert_rows(
        warehouse.sale_status(sales).select("row_id", "status", "nombre", "importe"),
        [
            (1, "fact", None, 20),
            (2, "fact", "Atril", 20),
            (3, "superseded", None, None),
            (4, "invalid", None, None),
            (5, "unknown_product", None, None),
        ],
    )
    assert "| ventas | 2 |" in Path(warehouse.report_path).read_text()


def test_warehouse_loads_from_landing_files(spark, drops, out):
    catalog = "id,nombre,categoría,precio_lista\nP001,Lupa,Baño,9\nP001,Lupa,Óptica,9\nP002,,,caro"
    write_files(Path(drops), {"productos.csv": catalog})
    for _ in range(2):
        cli.main(["warehouse", drops, out])
    warehouse = Warehouse(spark, out)
    fact_df = warehouse.fact.read().select("id_cliente", "categoria", "importe")
    assert_rows(fact_df, [("C001", "Óptica", 10), ("C002", "Óptica", 25)])
    reasons = [rules.CORRUPT_RECORD] * 2 + [rules.UNITS_NEGATIVE, rules.PRODUCT_UNKNOWN]
    assert_rows(warehouse.rejected_sales.read().select("_reason"), zip(reasons))
