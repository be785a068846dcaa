"""Schemas and partition layouts of the sales tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_parts, utc_date
from tillhouse.operators.merge import ACTION, KEPT
from tillhouse.sales.schema import (
    AMOUNT_SUM_TYPE,
    AMOUNT_TYPE,
    LINEAGE_DDL,
    SALE_KEY,
    SALE_VALUES_DDL,
    UNITS_SUM_TYPE,
    amount,
)
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.table import (
    Table,
    hash_partition,
    parse_bucket_count,
    get_partition_columns,
)

AMOUNT_DDL = f"importe {AMOUNT_TYPE}"
LABEL_DDL = "_load_label string"

_LARGE_TABLE_BYTES = 16 * 1024**3

# With a few years of daily partitions, this ratio yields about one file per bucket.
_TABLE_BYTES_PER_BUCKET = 256 * 1024**3
_MAX_BUCKETS = 256


class Grain(StrEnum):
    """Date partition granularity. A merge rewrites whole partitions, so partition by day once
    a month holds many gigabytes; below that, daily partitions only create small files.
    """

    MONTH = "month"
    DAY = "day"

    @classmethod
    def suiting(cls, size_bytes: int) -> "Grain":
        """Choose the grain for a table of this size, assuming a few years of sales."""
        return cls.DAY if size_bytes > _LARGE_TABLE_BYTES else cls.MONTH


def choose_bucket_count(size_bytes: int) -> int:
    """Choose the bucket count per date partition by table size, assuming a few years of sales."""
    return min(max(size_bytes // _TABLE_BYTES_PER_BUCKET, 1), _MAX_BUCKETS)


def infer_partition_layout(partition_columns: Sequence[str]) -> dict:
    """Infer a sales table's ``grain`` and ``buckets`` from its partition columns."""
    grain = Grain.DAY if "fecha" in partition_columns else Grain.MONTH
    return {"grain": grain, "buckets": parse_bucket_count(partition_columns) or 1}


def monthly_table(
    spark: SparkSession, path: str, ddl: str, date_column: Column
) -> Table:
    """Define a table partitioned by the ``year`` and ``month`` of ``date_column``."""
    return Table(spark, path, f"{ddl}, year int, month int", date_parts(date_column))


def log_table(spark: SparkSession, path: str, ddl: str, time: str) -> Table:
    """Define a log table for appends, partitioned by the UTC month of the timestamp ``time``."""
    return replace(monthly_table(spark, path, ddl, utc_date(F.col(time))), time=time)


def sales_table(
    spark: SparkSession,
    path: str,
    *extra_ddl: str,
    grain: Grain = Grain.MONTH,
    buckets: int = 1,
) -> Table:
    """Define a table with one row per sale and any additional columns in ``extra_ddl``.

    The date is part of the key, so updates never move a sale to another partition. With multiple
    ``buckets``, each date is subpartitioned by key hash, so a late-arriving row rewrites only its
    own bucket. ``grain`` and ``buckets`` apply to new tables; existing tables keep their layout.
    """
    if existing_partition_columns := get_partition_columns(Folder(spark, path)):
        grain, buckets = infer_partition_layout(existing_partition_columns).values()
    sale_date = F.col("fecha")
    partitions = {"fecha": sale_date} if grain == Grain.DAY else date_parts(sale_date)
    if buckets > 1:
        partitions |= hash_partition(buckets, *SALE_KEY)
    partition_ddl = [f"{name} int" for name in partitions if name != "fecha"]
    columns = [
        SALE_VALUES_DDL,
        *extra_ddl,
        "_ingest_ts timestamp",
        f"{ACTION} string",
        *partition_ddl,
    ]
    return Table(spark, path, ", ".join(columns), partitions, SALE_KEY)


def quarantine_table(spark: SparkSession, path: str, position_column: str) -> Table:
    """Define the table of rejected rows, partitioned by ingestion month.

    ``position_column`` names the column that holds a row's position within its batch.
    """
    rejection_ddl = "_reason string, reason_count int, _row string, _line string"
    ddl = f"{position_column} bigint, {rejection_ddl}, {LINEAGE_DDL}, {LABEL_DDL}"
    return log_table(spark, path, ddl, "_ingest_ts")


def daily_gold_table(spark: SparkSession, path: str) -> Table:
    """Define the table of daily revenue, units and line counts from ``metrics.daily_totals``."""
    ddl = f"fecha date, importe_total {AMOUNT_SUM_TYPE}, unidades {UNITS_SUM_TYPE}, lineas bigint"
    return replace(monthly_table(spark, path, ddl, F.col("fecha")), key=["fecha"])


def ledger_table(spark: SparkSession, path: str) -> Table:
    """Define the table that tracks fully loaded files and their metadata at load time."""
    ddl = f"size_bytes bigint, mtime timestamp, loaded_at timestamp, {LINEAGE_DDL}, {LABEL_DDL}"
    return log_table(spark, path, ddl, "loaded_at")


def add_missing_columns(table: Table, df: DataFrame) -> DataFrame:
    """Add any table columns missing from ``df`` as typed nulls."""
    missing_fields = [field for field in table.schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def conform_sales_to_schema(table: Table, sales: DataFrame) -> DataFrame:
    """Add the amount to typed external sales and fill missing table columns with nulls."""
    return add_missing_columns(table, sales.withColumn("importe", amount()))


def import_sales(table: Table, sales: DataFrame) -> Table:
    """Initialize a sales table from externally cleaned sales, replacing its contents."""
    table.replace(conform_sales_to_schema(table, sales).withColumn(ACTION, F.lit(KEPT)))
    return table


def read_date_partitions(table: Table, dates: DataFrame) -> DataFrame:
    """Read all buckets of the date partitions that cover the ``fecha`` values in ``dates``."""
    date_partitions = {
        name: expr
        for name, expr in table.partitions.items()
        if not parse_bucket_count([name])
    }
    return replace(table, partitions=date_partitions).read_touched(dates)


def read_date_range(table: Table, start_date: date, end_date: date) -> DataFrame:
    """Read the sales in an inclusive date range, using partition pruning."""
    df = table.read().filter(F.col("fecha").between(start_date, end_date))
    if "month" not in table.partitions:
        return df
    month_index = F.col("year") * 12 + F.col("month")
    return df.filter(
        month_index.between(
            start_date.year * 12 + start_date.month, end_date.year * 12 + end_date.month
        )
    )
