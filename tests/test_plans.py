"""Test physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.samples import bronze
from tillhouse.operators import merge, ordering
from tillhouse.plans.bronze_etl import create_bronze_lake
from tillhouse.queries import analytics, cleaning, quality
from tillhouse.queries.inputs import stored_sales, strict_silver
from tillhouse.sales import reports
from tillhouse.sales.rules import strict_rules
from tillhouse.sales.schema import SALE_KEY

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8_000

BRONZE_QUERIES = [
    cleaning.validate_strict,
    cleaning.validate_first_failure,
    cleaning.silver_last_wins,
    cleaning.custom_steps_and_rules,
    quality.compare_rule_profiles,
    quality.layer_reconciliation,
    quality.quarantine_reason_counts,
    analytics.top_products_capped,
]


@pytest.fixture
def plan(capsys, settings_for_test):
    """Return an explain function, with AQE and auto-broadcast disabled to simulate large tables."""
    settings_for_test(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", BRONZE_QUERIES)
def test_bronze_is_parsed_once_by_jit_compilable_code(spark, sample_dir, plan, query):
    result = query(spark, sample_dir)
    assert "Python" not in plan(result)
    assert len(re.findall(r"Generate inline\(array\(struct\(sale", plan(result))) == 1
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(result, "codegen"))
    assert max(map(int, method_sizes)) < JIT_LIMIT


def test_validation_prunes_unused_columns(spark, sample_dir, plan):
    plan_text = plan(cleaning.validate_strict(spark, sample_dir), "formatted")
    (read_schema,) = re.findall("ReadSchema: .*", plan_text)
    assert (
        "nombre_producto" not in read_schema
        and "_batch_id" not in read_schema
        and "Exchange" not in plan_text
    )


def upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
    return merge.upsert_newer(target, updates, SALE_KEY, ["_ingest_ts"])


def test_upsert_reuses_deduplication_shuffle(spark, sample_dir, plan):
    merged = upsert(stored_sales(spark, sample_dir), strict_silver(spark, sample_dir))
    assert plan(merged).count("Exchange") == 2


def test_hot_key_is_split_across_partitions(spark, settings_for_test):
    settings_for_test({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id"))
    )
    result = ordering.with_successor(skewed_df, ["key"], ["id"], "pos", "next")
    partition_stats = (
        result.groupBy(F.spark_partition_id())
        .agg(F.count("pos"), F.max("pos"))
        .collect()
    )
    assert max(max_pos for *_, max_pos in partition_stats) == 81_000
    assert max(size for _, size, _ in partition_stats) < 45_000


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting rows read across all actions."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_load_scans_bronze_once_and_report_scans_silver_once(spark, out):
    raw_df, raw_reads = with_row_counter(
        bronze(spark, {}, {"id_cliente": "C002"}, {"unidades": "x"})
    )
    lake = create_bronze_lake(spark, out)
    lake.load(raw_df, strict_rules())
    silver_df, silver_reads = with_row_counter(lake.silver.read())
    reports.compute_sales_metrics(
        bronze(spark), silver_df, lake.quarantine.read()
    ).collect()
    assert (raw_reads.value, silver_reads.value) == (3, 2)
