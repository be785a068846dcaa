"""Shared inputs and settings for the predefined queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.bronze_etl import create_bronze_lake
from tillhouse.plans.lake import SalesLake
from tillhouse.sales.cleaning import ARRIVAL_ORDER, deduplicate_sales
from tillhouse.sales.rules import Limits, strict_rules
from tillhouse.sales.tables import Grain, choose_bucket_count, import_sales, sales_table
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.datasets import dataset_path, read_dataset
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.table import Table

# The queries report as of year-end 2026. Fixed dates keep their results reproducible.
RUN_TIME = datetime(2027, 1, 5, tzinfo=UTC)
LIMITS = Limits(as_of=date(2026, 12, 31))


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch folder."""
    return output or create_scratch_folder(spark, "output")


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze sales: raw string columns, ``row_id`` and lineage."""
    return read_dataset(spark, data_dir, "raw_ventas")


def stored_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed sales written by previous loads, one row per sale."""
    return read_dataset(spark, data_dir, "stored_ventas")


def layout_for(spark: SparkSession, data_dir: str, dataset: str) -> dict:
    """Choose a table's partition ``grain`` and ``buckets`` from the size of its source dataset."""
    size_bytes = Folder(spark, dataset_path(data_dir, dataset)).size_bytes()
    return {
        "grain": Grain.suiting(size_bytes),
        "buckets": choose_bucket_count(size_bytes),
    }


def lake_for_raw_sales(
    spark: SparkSession, data_dir: str, output: str | None
) -> SalesLake:
    """Create the target lake for bronze sales, partitioned according to the dataset's size."""
    grain = layout_for(spark, data_dir, "raw_ventas")["grain"]
    return create_bronze_lake(spark, output_folder(spark, output), grain)


def copy_stored_sales(
    spark: SparkSession, data_dir: str, output: str | None = None, **layout
) -> Table:
    """Copy stored sales into a writable partitioned table, leaving the input unchanged."""
    layout = layout_for(spark, data_dir, "stored_ventas") | layout
    table = sales_table(spark, f"{output_folder(spark, output)}/ventas", **layout)
    return import_sales(table, stored_sales(spark, data_dir))


def raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze catalog, which may contain multiple versions per product."""
    return read_dataset(spark, data_dir, "raw_productos")


def strict_validated_sales(
    spark: SparkSession, data_dir: str, limits: Limits = LIMITS
) -> DataFrame:
    """Return bronze sales with their parsed values and strict validation results."""
    return strict_rules(limits).check(raw_sales(spark, data_dir))


def strict_silver(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Build silver using the strict rules, passing through the bronze columns in ``extra_cols``."""
    validated = strict_validated_sales(spark, data_dir)
    return deduplicate_sales(
        validated.select("sale", "is_valid", *ARRIVAL_ORDER, *extra_cols)
    )
