"""Load and merge queries. Each writes to tables and reads its result back from storage."""

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.merge import ACTION
from tillhouse.plans import maintenance
from tillhouse.plans.bronze_etl import replay_quarantine, run_bronze_etl
from tillhouse.plans.staged import StagedChain
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.inputs import (
    LIMITS,
    RUN_TIME,
    lake_for_raw_sales,
    output_folder,
    raw_catalog,
    raw_sales,
    stored_sales,
    strict_silver,
    strict_validated_sales,
    copy_stored_sales,
)
from tillhouse.sales import tables
from tillhouse.sales.cleaning import ARRIVAL_ORDER, prepare_validated_rows
from tillhouse.sales.metrics import daily_totals
from tillhouse.sales.rules import (
    RuleSet,
    basic_rules,
    first_failure_rules,
    strict_rules,
)
from tillhouse.sales.schema import LINEAGE, MEASURES, SALE_KEY, SALE_VALUES
from tillhouse.scratch import checkpoint
from tillhouse.sources.datasets import read_dataset

MERGED_COLUMNS = (*SALE_VALUES, "_ingest_ts", ACTION)


def sales_etl_basic_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: RuleSet | None = None,
) -> DataFrame:
    """Load bronze (basic rules by default), write exports and the main report, and return silver."""
    lake = lake_for_raw_sales(spark, data_dir, output)
    bronze = raw_sales(spark, data_dir)
    run_bronze_etl(lake, bronze, rules or basic_rules(), RUN_TIME)
    return lake.silver.read().select(*SALE_VALUES, "importe", "row_id", "_ingest_ts")


def quarantine_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rows that fail the strict rules, export them as CSV and return them."""
    lake = lake_for_raw_sales(spark, data_dir, output)
    lake.store_rejected(
        prepare_validated_rows(strict_validated_sales(spark, data_dir), "row_id")
    )
    lake.register()
    lake.export_rejected()
    return lake.quarantine.read().select(
        "row_id", "_reason", "reason_count", "_row", *LINEAGE
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay quarantined rows with standardized IDs and return the outcome for each row."""
    lake = lake_for_raw_sales(spark, data_dir, output)
    rules = strict_rules(LIMITS)
    lake.load(raw_sales(spark, data_dir), rules)
    return replay_quarantine(lake, rules).drop("_batch_id")


def clean_full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fully refresh the staged pipeline's clean table from its partitioned bronze data."""
    pipeline = StagedChain(spark, output_folder(spark, output), arrival=("row_id",))
    pipeline.store_valid(first_failure_rules().check(raw_sales(spark, data_dir)))
    return pipeline.refresh_clean()


def product_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the latest valid version of each product, quarantining invalid catalog rows."""
    return Warehouse(spark, output_folder(spark, output)).load_catalog(
        raw_catalog(spark, data_dir)
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the catalog and bronze sales into the warehouse and return the sales fact table."""
    warehouse = Warehouse(spark, output_folder(spark, output))
    warehouse.load(raw_catalog(spark, data_dir), raw_sales(spark, data_dir))
    fact = warehouse.fact.read()
    return fact.select(
        *SALE_KEY, "nombre", "categoria", *MEASURES, "importe", "_ingest_ts"
    )


def warehouse_catalog_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each bronze sale's status after the initial catalog load and after all updates."""
    warehouse = Warehouse(spark, output_folder(spark, output))
    catalog = raw_catalog(spark, data_dir)
    sales = raw_sales(spark, data_dir)
    is_first_batch = F.col("_ingest_ts") == catalog.agg(F.min("_ingest_ts")).scalar()
    warehouse.load(catalog.filter(is_first_batch), sales)
    before = warehouse.sale_status(sales, lasting=True).withColumnRenamed(
        "status", "status_before"
    )
    warehouse.refresh_catalog(catalog.filter(~is_first_batch))
    warehouse.write_report(RUN_TIME)
    return warehouse.sale_status(before, "status_before").drop("_batch_id")


def replace_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the fact table with stored sales, then upsert bronze by key with no version check."""
    warehouse = Warehouse(spark, output_folder(spark, output))
    tables.import_sales(warehouse.fact, stored_sales(spark, data_dir))
    warehouse.load_catalog(raw_catalog(spark, data_dir))
    warehouse.load_fact(raw_sales(spark, data_dir))
    return warehouse.fact.read().select(*SALE_VALUES, "importe", "_ingest_ts", ACTION)


def upsert_newer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert cleaned bronze into stored sales; only strictly newer rows overwrite existing ones."""
    table = copy_stored_sales(spark, data_dir, output)
    maintenance.upsert_sales(table, strict_silver(spark, data_dir))
    return table.read().select(*MERGED_COLUMNS)


def incremental_by_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge sales dated on or after the latest stored sale date."""
    table = copy_stored_sales(spark, data_dir, output)
    validated = strict_validated_sales(spark, data_dir).select(
        "sale", "is_valid", *ARRIVAL_ORDER
    )
    maintenance.load_from_last_date(table, validated)
    return table.read().select(*MERGED_COLUMNS)


def apply_sales_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes to stored sales."""
    table = copy_stored_sales(spark, data_dir, output)
    maintenance.apply_change_feed(
        table, read_dataset(spark, data_dir, "ventas_changes")
    )
    return table.read().select(*MERGED_COLUMNS)


def refresh_daily_gold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed, refresh the gold daily totals and compare them with prior values."""
    output = output_folder(spark, output)
    silver = copy_stored_sales(spark, data_dir, output)
    gold = tables.daily_gold_table(spark, f"{output}/ventas_diarias")
    before = checkpoint(daily_totals(silver.read()))
    gold.replace(before)

    changes = read_dataset(spark, data_dir, "ventas_changes")
    maintenance.apply_change_feed(silver, changes)
    maintenance.refresh_gold_days(gold, silver, changes)
    return maintenance.compare_days(before, gold.read())


def read_latest_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: tuple[date, date] | None = None,
) -> DataFrame:
    """Read a date range from sales partitioned by month, defaulting to the latest sale's month."""
    table = copy_stored_sales(
        spark, data_dir, output, grain=tables.Grain.MONTH, buckets=1
    )
    if period is None:
        latest_date = maintenance.last_sale_date(table) or RUN_TIME.date()
        days_in_month = calendar.monthrange(latest_date.year, latest_date.month)[1]
        period = latest_date.replace(day=1), latest_date.replace(day=days_in_month)
    return tables.read_date_range(table, *period).drop(ACTION)
