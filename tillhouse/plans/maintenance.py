"""Incremental updates to silver and gold tables from newer rows and CDC feeds."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.merge import (
    DELETE,
    MergeFunction,
    Version,
    apply_changes,
    latest_changes,
    upsert_newer,
)
from tillhouse.sales.cleaning import deduplicate_sales
from tillhouse.sales.metrics import daily_totals
from tillhouse.sales.schema import MEASURES, SALE_KEY
from tillhouse.sales.tables import conform_sales_to_schema, read_date_partitions
from tillhouse.sources.table import Table

# The latest change to a sale takes precedence; ties are broken by the highest change ID.
CHANGE_ORDER = ("_ingest_ts", "change_id")

_UPDATABLE_COLUMNS = (*MEASURES, "importe", "_ingest_ts")


def make_upsert_merge(version: Version = ("_ingest_ts",)) -> MergeFunction:
    """Return a merge function that inserts new sales and applies only strictly newer updates."""
    return partial(upsert_newer, keys=SALE_KEY, version=version)


def upsert_sales(
    table: Table, updates: DataFrame, version: Version = ("_ingest_ts",)
) -> None:
    """Insert new sales and update existing ones only if the incoming row is strictly newer."""
    table.merge(updates, make_upsert_merge(version))


def last_sale_date(table: Table) -> date | None:
    """Return the latest sale date, or ``None`` if the table is empty."""
    return table.read().agg(F.max("fecha")).first()[0]


def load_from_last_date(
    table: Table, validated: DataFrame, look_back_days: int = 0
) -> None:
    """Upsert sales dated on or after the table's latest date, which may be only partly loaded.

    Increase ``look_back_days`` to include late-arriving rows. The date is part of the key, so
    older rows can be filtered out before the shuffle.
    """
    if watermark := last_sale_date(table):
        validated = validated.filter(
            F.col("sale.fecha") >= watermark - timedelta(days=look_back_days)
        )
    upsert_sales(table, deduplicate_sales(validated))


def apply_change_feed(table: Table, changes: DataFrame) -> None:
    """Apply each sale's latest add, change or delete, regardless of the stored row's timestamp."""
    latest = latest_changes(changes, SALE_KEY, CHANGE_ORDER)
    table.merge(conform_sales_to_schema(table, latest), make_cdc_merge(table))


def make_cdc_merge(table: Table) -> MergeFunction:
    """Return a CDC merge function that expects one change per sale.

    Changes must first pass through ``conform_sales_to_schema``. An update sets the measures,
    amount and ingest time, and preserves the existing product name and lineage.
    """
    preserved_columns = [
        name for name in table.schema.names if name not in _UPDATABLE_COLUMNS
    ]
    return partial(apply_changes, keys=SALE_KEY, preserve=preserved_columns)


def refresh_gold_days(gold: Table, silver: Table, affected_rows: DataFrame) -> None:
    """Recompute gold for the dates in ``affected_rows``, deleting days with no remaining sales."""
    days = affected_rows.select("fecha").dropna().distinct()
    # There is at most one row per calendar day, so the broadcast is bounded.
    totals = daily_totals(
        read_date_partitions(silver, days).join(F.broadcast(days), "fecha", "left_semi")
    )
    op = F.when(F.col("lineas").isNull(), DELETE).otherwise("change")
    changes = days.join(totals, "fecha", "left").withColumn("op", op)
    gold.merge_changes(changes, partial(apply_changes, keys=["fecha"]))


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the daily totals in ``after`` with a line count delta and a ``changed`` flag."""
    metrics = F.struct("importe_total", "lineas")
    return after.join(
        before.select("fecha", metrics.alias("old")), "fecha", "left"
    ).select(
        "fecha",
        "importe_total",
        "lineas",
        (F.col("lineas") - zero_if_null(F.col("old.lineas"))).alias("lineas_delta"),
        (~metrics.eqNullSafe(F.col("old"))).alias("changed"),
    )
