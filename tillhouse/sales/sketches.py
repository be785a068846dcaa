"""Approximate aggregations based on sketches that are built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.columns import union_by_name
from tillhouse.sales.quality import QUARTILES
from tillhouse.sales.schema import amount

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 500

_GROUPING_LEVELS = {"mes": ["mes"], "producto": ["id_producto"], "total": []}


def build_customer_sketches(sales: DataFrame) -> DataFrame:
    """Build a line count and customer HLL sketch per month and product, to store for reuse."""
    return sales.groupBy(month_start(F.col("fecha")).alias("mes"), "id_producto").agg(
        F.count("*").alias("lineas"),
        F.hll_sketch_agg(F.xxhash64("id_cliente"), _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and product, per month, per product and overall."""
    rollups = [
        sketches.groupBy(*keys).agg(
            F.lit(level).alias("nivel"),
            F.sum("lineas").alias("lineas"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        for level, keys in _GROUPING_LEVELS.items()
    ]
    return union_by_name(
        [sketches.withColumn("nivel", F.lit("mes_producto")), *rollups]
    ).select(
        "nivel",
        "mes",
        "id_producto",
        zero_if_null(F.col("lineas")).alias("lineas"),
        zero_if_null(F.hll_sketch_estimate("sketch")).alias("clientes"),
    )


def compute_product_quartiles(sales: DataFrame) -> DataFrame:
    """Summarize line amounts per product: exact count, min and max, and approximate quartiles."""
    amounts = sales.select(
        "id_producto", amount().cast("double").alias("value")
    ).dropna()
    summary = amounts.groupBy("id_producto").agg(
        F.count("*").alias("lineas"),
        F.min("value").alias("min_value"),
        F.percentile_approx(
            "value", list(QUARTILES.values()), _PERCENTILE_ACCURACY
        ).alias("quartiles"),
        F.max("value").alias("max_value"),
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summary.select("id_producto", "lineas", "min_value", *quartiles, "max_value")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return exact counts of string values found in at least a ``min_support`` fraction of rows.

    The first pass keeps 2 / min_support counters per column and has no false negatives. The second
    counts only those candidates, so the long tail of rare values is never shuffled.
    """
    frequent_items = df.freqItems(list(columns), min_support / 2).toDF(*columns)
    candidates = frequent_items.unpivot([], list(columns), "field", "values").select(
        "field", F.explode("values").alias("value")
    )
    min_count = math.ceil(round(min_support * df.count(), 6))
    return (
        df.unpivot([], list(columns), "field", "value")
        .join(F.broadcast(candidates), ["field", "value"], "left_semi")
        .groupBy("field", "value")
        .agg(F.count("*").alias("filas"))
        .filter(F.col("filas") >= min_count)
    )
