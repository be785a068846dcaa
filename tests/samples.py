"""Builders for small test datasets. All values, including invalid ones, are synthetic."""

import os
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sales.schema import (
    LINEAGE_DDL,
    SALE_RAW_COLUMNS,
    SALE_RAW_DDL,
    SALE_VALUES_DDL,
)
from tillhouse.streaming.changes import CHANGE_DDL

RAW_DDL = f"row_id bigint, {SALE_RAW_DDL}, {LINEAGE_DDL}"
STORED_DDL = f"{SALE_VALUES_DDL}, _ingest_ts timestamp"
CATALOG_DDL = (
    "row_id bigint, id_producto string, nombre string, categoria string, precio_lista string, "
    "_ingest_ts timestamp, _source_file string"
)
SALES_DATASETS = {
    "raw_ventas": RAW_DDL,
    "stored_ventas": STORED_DDL,
    "raw_productos": CATALOG_DDL,
    "ventas_changes": CHANGE_DDL,
    "expected_volume": "tienda string, fecha date, lineas_esperadas int",
    "drop_files": "path string, mtime timestamp, content string",
    "load_ledger": "_source_file string, size_bytes bigint, mtime timestamp, loaded_at timestamp",
}

HEADER = ",".join(SALE_RAW_COLUMNS)
VALID_CELLS = dict(
    zip(SALE_RAW_COLUMNS, ["2025-03-01", "C001", "P001", "Lupa", "2", "10.00"])
)


def timestamp_at(hour: float) -> datetime:
    """Return an ingestion timestamp offset by `hour` hours from 2026-01-01 UTC."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow so that using it does not start a Python worker."""
    return spark.createDataFrame(_to_arrow_table(rows, ddl))


def _to_arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def bronze(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build bronze rows from valid defaults and per-row overrides, with row IDs starting at 1."""
    lineage = {"_ingest_ts": timestamp_at(0), "_source_file": "a.csv", "_batch_id": "a"}
    rows = [
        tuple(({"row_id": row_id} | VALID_CELLS | lineage | overrides).values())
        for row_id, overrides in enumerate(row_overrides, 1)
    ]
    return make_df(spark, rows, RAW_DDL)


def make_sale(
    day: str, customer: str, units: object, hour: float = 0, price: object = 10
) -> tuple:
    """Build a typed sales row for product P001."""
    measures = [None if value is None else Decimal(value) for value in (units, price)]
    return date.fromisoformat(day), customer, "P001", *measures, timestamp_at(hour)


def stored(spark: SparkSession, *sales: tuple) -> DataFrame:
    return make_df(spark, list(sales), STORED_DDL)


def write_files(output_dir: Path, files: dict[str, str], hour: float = 0) -> str:
    for name, content in files.items():
        path = output_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        os.utime(path, (timestamp_at(hour).timestamp(),) * 2)
    return str(output_dir)


def write_datasets(
    output_dir: Path, schemas: dict[str, str], datasets: dict[str, list[tuple]]
) -> str:
    for name, ddl in schemas.items():
        pq.write_table(
            _to_arrow_table(datasets.get(name, []), ddl), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_sales(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate sales datasets with a hot key, date gaps, nulls and invalid values.

    Key cardinality is low so that multiple versions per key and ties are common.
    """
    choice = random.Random(seed).choice
    days = [
        "2025-01-01",
        "2025-01-02",
        "2025-02-27",
        "2025-12-29",
        "2026-01-04",
        "2026-12-31",
    ]
    customers = ["C001", "C002", "C003"]
    products = [f"P00{n}" for n in range(1, 8)]
    column_values = [
        days * 6
        + [
            None,
            " ",
            "20250101",
            "02/01/2025",
            "27/02/2025",
            "2025-02-30",
            "2024-12-31",
        ],
        customers * 9
        + [None, "", "c001", "Ç002", " C003\xa0", "NA", "C1000001", "C４２７"],
        products * 4 + [None, "\t", "p002", "P1", "P001\t"],
        ["Lupa", "Lupa", "lupa", "Jarrón", "Jarrón | 2", None, ""],
        ["1", "2", "100", "1.5"] * 6
        + [None, "0", "-1", "101", "1e1", ".0004", "1,5", "nan"],
        ["10", "12,5", "150", "150.01"] * 6
        + [None, "0", "-2", "1000.00005", "3 €", "1.234,5"],
    ]
    hot_key = ["2025-01-01", "C001", "P001"]
    raw = []
    for row_id in range(600):
        row = [choice(options) for options in column_values]
        batch = choice(range(5))
        key = hot_key if row_id % 3 == 0 else row[:3]
        raw.append(
            (
                row_id,
                *key,
                *row[3:],
                timestamp_at(batch // 2 * 500),
                f"f{batch % 4}.csv",
                f"b{batch}",
            )
        )

    dates = [date.fromisoformat(day) for day in days[:-1]]
    dates += [date(2025, 10, 1) + timedelta(days=n) for n in range(0, 90, 3)]
    units = [None, *map(Decimal, ["1", "2", "0", "-3", "0.125", "240"])]
    prices = [
        None,
        *map(Decimal, ["10", "10", "10", "12.5", "0", "0.0025", "50", "50.0001", "2"]),
    ]

    def key() -> tuple:
        return (
            choice(dates),
            choice([*customers, "c001", ""]),
            choice([*products, "p001", "P999"]),
        )

    def values() -> tuple:
        return choice(units), choice(prices), timestamp_at(choice([0, 500, 1000]))

    sales = [(*sale_key, *values()) for sale_key in sorted({key() for _ in range(400)})]
    operations = ["add", "change", "delete", "delete", "DELETE", None]
    changes = [
        (n, choice(operations), *choice([key(), choice(sales)[:3]]), *values())
        for n in range(200)
    ]
    changes += [(200, "add", None, "C001", "P001", *values()), *changes[:20]]
    changes += [
        (300 + n, "delete", *row[:3], None, None, timestamp_at(2000))
        for n, row in enumerate([*sales, *(change[2:] for change in changes)])
        if row[0] and row[0].month == 2
    ]
    catalog = [
        (
            row_id,
            choice([*products[:-1], " P001 ", None, "p002"]),
            choice(["Lupa", " Paño ", None]),
            choice(["Baño", "baño", "", None]),
            choice(["1,5", "20", "0", "-1", "caro", None]),
            timestamp_at(choice([0, 1])),
            "catalogo.csv",
        )
        for row_id in range(50)
    ]
    catalog.append((50, "P007", "Atril", "Baño", "-1", timestamp_at(0), "catalogo.csv"))
    expected_volume = [
        (choice("ab"), choice(dates[:9]), choice([None, 0, 0, 3])) for _ in range(16)
    ]
    paths = [
        "b.csv",
        "Z.csv",
        "a.jsonl",
        "ñ.ndjson",
        "x.CSV",
        "sub/a.csv",
        "a.csv.tmp",
        "csv",
    ]
    ledger = [
        ("b.csv", 0, timestamp_at(0), timestamp_at(hour)) for hour in (1, 1, 2)
    ] + [("b.csv", 9, timestamp_at(0), timestamp_at(3))]
    ledger += [
        ("Z.csv", 2, timestamp_at(0), timestamp_at(1)),
        ("a.jsonl", 3, timestamp_at(2), timestamp_at(3)),
        ("x.CSV", 8, timestamp_at(4), timestamp_at(5)),
    ]
    first_batch = [row[1:7] for row in raw if row[-1] == "b0"]
    reloads = {
        "again": first_batch[::-1],
        "third": first_batch,
        "shorter": first_batch[1:],
    }
    reloads |= {"left": [("x", *[None] * 5)], "right": [(None, "x", *[None] * 4)]}
    for name, lines in reloads.items():
        raw += [
            (len(raw) + n, *line, timestamp_at(-1), f"{name}.csv", name)
            for n, line in enumerate(lines)
        ]
    return {
        "raw_ventas": raw,
        "load_ledger": ledger,
        "stored_ventas": sales,
        "raw_productos": catalog,
        "ventas_changes": changes,
        "expected_volume": expected_volume + expected_volume[:4],
        "drop_files": [
            (name, timestamp_at(n), "ñ" * n) for n, name in enumerate(paths)
        ],
    }
