"""Parse, validate and deduplicate bronze rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import text
from tillhouse.operators.validation import apply_custom_steps
from tillhouse.queries.inputs import (
    LIMITS,
    raw_catalog,
    raw_sales,
    stored_sales,
    strict_silver,
    strict_validated_sales,
)
from tillhouse.sales import cleaning, products
from tillhouse.sales.rules import Limits, first_failure_rules
from tillhouse.sales.schema import LINEAGE, SALE_RAW_COLUMNS, SALE_VALUES


def parse_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze row's key and measures; unparseable values become null."""
    return cleaning.type_cells(raw_sales(spark, data_dir)).select(
        "row_id", *SALE_VALUES
    )


def validate_strict(
    spark: SparkSession, data_dir: str, limits: Limits = LIMITS
) -> DataFrame:
    """Validate each bronze row against the strict rules, reporting all failures."""
    return strict_validated_sales(spark, data_dir, limits).select(
        "row_id", "is_valid", "_reason"
    )


def validate_first_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bronze row against the staged pipeline's rules, reporting its first failure."""
    validated = first_failure_rules().check(raw_sales(spark, data_dir))
    return validated.select("row_id", "is_valid", "_reason")


def silver_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each sale, with its amount and lineage."""
    silver = strict_silver(
        spark, data_dir, "nombre_producto", "_source_file", "_batch_id"
    )
    return silver.select(*SALE_RAW_COLUMNS, "importe", "row_id", *LINEAGE)


def superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sale versions that a later version superseded in silver."""
    return cleaning.superseded_versions(strict_validated_sales(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and strip accents from IDs and product names, and uppercase the IDs."""
    product_name = text.normalize_text(F.col("nombre_producto")).alias(
        "nombre_producto"
    )
    standardized = cleaning.standardize_ids(raw_sales(spark, data_dir))
    return standardized.select("row_id", "id_cliente", "id_producto", product_name)


def custom_steps_and_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply custom transforms and filters, and return the row counts for each filter."""
    transforms = [
        lambda df: df.withColumn("id_producto", F.upper("id_producto")),
        lambda df: df.withColumn(
            "precio_unitario", F.replace("precio_unitario", F.lit("€"))
        ),
        cleaning.type_cells,
    ]
    units = F.col("unidades")
    filters = [
        ("obligatorios", F.least(*[F.col(name).isNotNull() for name in SALE_VALUES])),
        ("unidades_enteras", (units >= 0) & (units == F.floor(units))),
        ("precio_no_negativo", F.col("precio_unitario") >= 0),
        ("patron_producto", text.matches(F.col("id_producto"), "P[0-9]+")),
    ]
    return apply_custom_steps(raw_sales(spark, data_dir), transforms, filters).funnel


def catalog_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored sales whose product has no valid catalog row, with the cause."""
    catalog = products.validate_catalog(raw_catalog(spark, data_dir))
    return products.catalog_orphans(stored_sales(spark, data_dir), catalog)
