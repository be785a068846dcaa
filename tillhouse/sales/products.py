"""Build the product dimension from the catalog and validate sales against it."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, utc_date
from tillhouse.functions.numbers import percentage
from tillhouse.functions.parsing import parse_money
from tillhouse.functions.text import trim_to_null
from tillhouse.operators.columns import compute_once, union_by_name
from tillhouse.operators.merge import Version, latest_by_key
from tillhouse.operators.validation import Rule, split_valid, validate_all
from tillhouse.sales import rules
from tillhouse.sales.cleaning import ARRIVAL_ORDER, deduplicate_sales
from tillhouse.sales.metrics import product_revenue
from tillhouse.sales.schema import AMOUNT_SUM_TYPE, SALE_KEY, amount
from tillhouse.scratch import materialize

CATALOG_TEXT_COLUMNS = ("id_producto", "nombre", "categoria")
CATALOG_RAW_COLUMNS = (*CATALOG_TEXT_COLUMNS, "precio_lista")


def validate_catalog(raw: DataFrame) -> DataFrame:
    """Add the typed ``product`` struct and check it has an id and a non-negative list price."""
    product = F.struct(
        *[trim_to_null(F.col(name)).alias(name) for name in CATALOG_TEXT_COLUMNS],
        parse_money(F.col("precio_lista")).alias("precio_lista"),
    )
    price = F.col("product.precio_lista")
    return validate_all(
        compute_once(raw, product=product),
        [
            Rule(rules.PRODUCT_MISSING, F.col("product.id_producto").isNull()),
            Rule(rules.PRICE_UNREADABLE, price.isNull()),
            Rule(rules.PRICE_NEGATIVE, price < 0),
        ],
    )


def build_dimension(
    validated_catalog: DataFrame, version: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest valid version of each product, with its lineage columns."""
    lineage_cols = "_ingest_ts", "row_id", "_source_file"
    versions = split_valid(validated_catalog).valid.select("product.*", *lineage_cols)
    return latest_by_key(versions, ["id_producto"], version)


def validate_sales(raw: DataFrame, dimension: DataFrame) -> DataFrame:
    """Validate raw sales with the warehouse rules, also rejecting products not in the dimension.

    Pass a materialized dimension so Spark knows its size and can broadcast it when it is small.
    """
    product_id = F.col("sale.id_producto")
    dimension_keys = dimension.select(F.col("id_producto").alias("_listed"))
    sales = rules.parse_sales(raw).join(
        dimension_keys, product_id == F.col("_listed"), "left"
    )
    unknown_product_rule = Rule(
        rules.PRODUCT_UNKNOWN, product_id.isNotNull() & F.col("_listed").isNull()
    )
    rule_set = rules.warehouse_rules()
    return (
        replace(rule_set, rules=[*rule_set.rules, unknown_product_rule])
        .check(sales)
        .drop("_listed")
    )


def build_fact(
    validated_sales: DataFrame, dimension: DataFrame, version: Version = ARRIVAL_ORDER
) -> DataFrame:
    """Inner-join the latest valid version of each sale to the product dimension.

    The amount uses the price paid, never the list price. The ingestion timestamp is the sale's.
    """
    return deduplicate_sales(validated_sales, version).join(
        dimension.select(*CATALOG_RAW_COLUMNS), "id_producto"
    )


def catalog_orphans(sales: DataFrame, validated_catalog: DataFrame) -> DataFrame:
    """Return typed sales with no dimension match, and whether the product is absent or invalid."""
    catalog_products = materialize(
        validated_catalog.groupBy("product.id_producto").agg(
            F.bool_or("is_valid").alias("usable")
        )
    )
    has_valid_version = F.col("usable")
    cause = F.when(has_valid_version.isNull(), "not_listed").otherwise(
        "catalog_row_invalid"
    )
    return (
        sales.join(catalog_products, "id_producto", "left")
        .filter(~has_valid_version.eqNullSafe(True))
        .select(*SALE_KEY, amount().alias("importe"), cause.alias("cause"))
    )


def list_price_discounts(sales: DataFrame, validated_catalog: DataFrame) -> DataFrame:
    """Compare each product's monthly revenue with revenue at the list price as of each sale date.

    A catalog version is effective from its UTC ingestion date. Only lines with an amount and a
    list price are included. Both sides are reduced to one row per product and day before the
    as-of join, so the number of days bounds the work even for heavily skewed products.
    """
    product_day_key = ["id_producto", "fecha"]
    versions = split_valid(validated_catalog).valid.select(
        "product.id_producto",
        utc_date(F.col("_ingest_ts")).alias("fecha"),
        "product.precio_lista",
        *ARRIVAL_ORDER,
    )
    daily_prices = latest_by_key(versions, product_day_key, ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )
    daily_sales = product_revenue(sales.filter(amount().isNotNull()), product_day_key)
    as_of_window = Window.partitionBy("id_producto").orderBy("fecha")
    list_revenue = F.col("importe_lista")
    actual_revenue = F.col("importe")
    return (
        union_by_name([daily_sales, daily_prices])
        .withColumn(
            "precio_lista", F.last("precio_lista", ignorenulls=True).over(as_of_window)
        )
        .dropna(subset=["lineas", "precio_lista"])
        .groupBy("id_producto", month_start(F.col("fecha")).alias("mes"))
        .agg(
            F.sum("lineas").alias("lineas"),
            F.sum("importe").cast(AMOUNT_SUM_TYPE).alias("importe"),
            F.sum(F.expr("unidades * precio_lista"))
            .cast(AMOUNT_SUM_TYPE)
            .alias("importe_lista"),
        )
        .withColumn(
            "descuento_pct", percentage(list_revenue - actual_revenue, list_revenue)
        )
    )
