"""Data quality monitors over bronze and stored sales."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.ledger import file_status
from tillhouse.queries.inputs import (
    LIMITS,
    raw_sales,
    stored_sales,
    strict_silver,
    strict_validated_sales,
)
from tillhouse.sales import quality, rules, sketches
from tillhouse.sales.schema import SALE_KEY
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.drops import build_drop_manifest, with_load_order


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    size_expr = "bigint(octet_length(content)) AS size_bytes"
    files = read_dataset(spark, data_dir, "drop_files")
    return build_drop_manifest(files.selectExpr("path", size_expr, "mtime"))


def list_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drop folder's loadable files with their load order and batch IDs."""
    files = with_load_order(_manifest(spark, data_dir))
    return files.select(
        "_source_file", "format", "size_bytes", "mtime", "load_order", "_batch_id"
    )


def drop_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the incremental load, classifying each file as new, changed, loaded or gone."""
    return file_status(
        _manifest(spark, data_dir), read_dataset(spark, data_dir, "load_ledger")
    )


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze loads that duplicate an earlier load's content, regardless of file name."""
    return quality.find_duplicate_loads(raw_sales(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days from each sale to the ingestion of its final version."""
    return quality.arrival_delays(strict_silver(spark, data_dir))


def compare_rule_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation results across the four rule sets to assess the impact of switching."""
    rule_sets = {
        "strict_ok": rules.strict_rules(LIMITS),
        "basic_ok": rules.basic_rules(),
        "mask_ok": rules.mask_rules(LIMITS),
        "first_failure_ok": rules.first_failure_rules(),
    }
    return quality.compare_rule_sets(raw_sales(spark, data_dir), rule_sets)


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the strict rules' rejection reasons by rejected row count."""
    return quality.reason_counts(
        strict_validated_sales(spark, data_dir).filter("NOT is_valid")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's bronze row count with its silver, quarantined and superseded counts."""
    bronze = raw_sales(spark, data_dir)
    load_key = ["_source_file", "_batch_id"]
    return quality.reconcile_loads(bronze, rules.strict_rules(LIMITS), load_key)


def quarantine_rate_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and cumulative percentage of rejected rows by ingestion date."""
    return quality.quarantine_rate_by_load_day(strict_validated_sales(spark, data_dir))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily silver row counts with the expected volume and flag missing days."""
    expected_volume = read_dataset(spark, data_dir, "expected_volume")
    return quality.daily_volume_check(strict_silver(spark, data_dir), expected_volume)


def shop_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check bronze for each shop's weekly file, flagging gaps where sales were expected."""
    expected_volume = read_dataset(spark, data_dir, "expected_volume")
    return quality.weekly_deliveries(raw_sales(spark, data_dir), expected_volume)


def profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for stored units, prices and amounts, with exact quartiles."""
    return quality.profile_measures(stored_sales(spark, data_dir))


def suspicious_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sales priced far from the product median, e.g. from a misplaced decimal point."""
    return quality.find_price_outliers(stored_sales(spark, data_dir))


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency raw dates, customers and products in bronze, e.g. from a stuck till."""
    return sketches.find_frequent_values(raw_sales(spark, data_dir), SALE_KEY)
