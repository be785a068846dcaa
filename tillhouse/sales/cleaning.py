"""Bronze-to-silver transformations: type casting, deduplication and quarantine handling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.records import pack_row
from tillhouse.functions.text import normalize_code
from tillhouse.operators.columns import conform_columns
from tillhouse.operators.merge import Version, latest_by_key
from tillhouse.operators.ordering import with_successor
from tillhouse.operators.validation import split_reasons, split_valid
from tillhouse.sales.rules import parse_sales
from tillhouse.sales.schema import (
    LINEAGE,
    MEASURES,
    SALE_RAW_COLUMNS,
    SALE_RAW_DDL,
    SALE_KEY,
    SALE_VALUES,
    amount,
)

# Versions of a sale are ordered by ingestion time, with ties broken by row arrival order.
ARRIVAL_ORDER = ("_ingest_ts", "row_id")


def type_cells(rows: DataFrame) -> DataFrame:
    """Replace the raw key and measure columns with their typed values."""
    parsed = rows if "sale" in rows.columns else parse_sales(rows)
    return parsed.withColumns({name: F.col("sale")[name] for name in SALE_VALUES}).drop(
        "sale"
    )


def valid_sales(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with typed columns."""
    return type_cells(split_valid(validated).valid)


def deduplicate_sales(
    validated: DataFrame, version: Version = ARRIVAL_ORDER
) -> DataFrame:
    """Return the silver rows: the latest valid version of each sale, with its amount.

    Invalid rows are filtered out first, so an invalid correction never replaces a valid row. All
    columns are shuffled, so select only the required ones beforehand.
    """
    return latest_by_key(valid_sales(validated), SALE_KEY, version).withColumn(
        "importe", amount()
    )


def superseded_versions(validated: DataFrame) -> DataFrame:
    """Return each superseded valid version of a sale with its successor and the amount delta."""
    versions = valid_sales(validated).select(*SALE_VALUES, *ARRIVAL_ORDER)
    history = with_successor(versions, SALE_KEY, ARRIVAL_ORDER, "version", "next")
    next_units, next_price = (F.col("next")[name] for name in MEASURES)
    is_unchanged = (next_units == F.col("unidades")) & (
        next_price == F.col("precio_unitario")
    )
    return history.filter(F.col("next").isNotNull()).select(
        "row_id",
        *SALE_KEY,
        "version",
        F.col("next.row_id").alias("replaced_by"),
        F.col("next._ingest_ts").alias("replaced_at"),
        (next_units * next_price - amount()).alias("importe_delta"),
        F.when(is_unchanged, "repeat").otherwise("correction").alias("kind"),
    )


def prepare_validated_rows(validated: DataFrame, position_col: str) -> DataFrame:
    """Project validated rows to the input schema shared by silver and the quarantine.

    Every row has its typed values, ``position_col``, lineage and ``is_valid``. Rejected rows also
    have ``_reason``, ``reason_count`` and their raw values serialized as JSON in ``_row``.
    """
    optional_cols = ["_reason", "_line", "_load_label"]
    is_rejected = ~F.col("is_valid")
    reason_count = F.array_size(split_reasons(F.col("_reason")))
    return conform_columns(validated, optional_cols, keep_extra=True).select(
        "sale.*",
        "nombre_producto",
        position_col,
        *LINEAGE,
        "is_valid",
        *optional_cols,
        F.when(is_rejected, reason_count).alias("reason_count"),
        F.when(is_rejected, pack_row(*SALE_RAW_COLUMNS)).alias("_row"),
    )


def unpack_quarantine_rows(quarantine: DataFrame) -> DataFrame:
    """Restore the raw columns of quarantined rows from the JSON in ``_row``."""
    parsed = quarantine.withColumn("_cells", F.from_json("_row", SALE_RAW_DDL))
    return parsed.select(*quarantine.columns, "_cells.*")


def standardize_ids(raw: DataFrame) -> DataFrame:
    """Trim the customer and product IDs, strip their accents and convert them to uppercase."""
    id_cols = ("id_cliente", "id_producto")
    return raw.withColumns({name: normalize_code(F.col(name)) for name in id_cols})
