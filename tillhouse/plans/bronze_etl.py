"""Jobs that read from a bronze table with ``row_id`` and lineage columns, rather than from files."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.merge import ACTION, INSERTED, REPLACED
from tillhouse.plans.lake import SalesLake
from tillhouse.sales.cleaning import (
    prepare_validated_rows,
    standardize_ids,
    unpack_quarantine_rows,
)
from tillhouse.sales.rules import RuleSet
from tillhouse.sales.tables import Grain
from tillhouse.scratch import materialize


def create_bronze_lake(
    spark: SparkSession, root: str, grain: Grain = Grain.MONTH
) -> SalesLake:
    """Create a lake that uses ``row_id`` as the arrival order."""
    return SalesLake(spark, root, position="row_id", grain=grain)


def run_bronze_etl(
    lake: SalesLake,
    bronze: DataFrame,
    rules: RuleSet,
    run_time: datetime,
    full_report: bool = False,
) -> DataFrame:
    """Load the rows, refresh the SQL tables, exports and report, and return the report metrics.

    The full report lists every product and day; the default has only top products and recent days.
    """
    lake.load(bronze, rules)
    write_report = lake.write_full_report if full_report else lake.write_report
    return lake.publish(rules, lambda: write_report(run_time, bronze))


def replay_quarantine(
    lake: SalesLake,
    rules: RuleSet,
    repair: Callable[[DataFrame], DataFrame] = standardize_ids,
) -> DataFrame:
    """Repair and revalidate the quarantined rows, and move those that pass into silver.

    Recovered rows keep their original arrival order, so silver ends up as if they had been
    valid from the start. Returns each row's ``outcome`` and remaining ``_reason``.
    """
    quarantined = lake.quarantine.read().withColumn(
        "corrupt", F.col("_line").isNotNull()
    )
    repaired = repair(unpack_quarantine_rows(quarantined))
    validated = materialize(
        prepare_validated_rows(rules.check(repaired), lake.position)
    )
    lake.store_valid(validated)

    # Silver is written first, so a failure may leave a row in both layers but never loses it.
    row_keys = lake.row_identity
    reason_cols = ["_reason", "reason_count"]
    rejected = validated.filter("NOT is_valid").select(*row_keys, *reason_cols)
    lake.quarantine.rewrite(
        validated, lambda existing: existing.drop(*reason_cols).join(rejected, row_keys)
    )

    silver_actions = lake.silver.read_touched(validated.filter("is_valid")).select(
        *row_keys, ACTION
    )
    outcome = (
        F.when(~F.col("is_valid"), "rejected")
        .when(F.col(ACTION).isNull(), "superseded")
        .when(F.col(ACTION) == INSERTED, INSERTED)
        .otherwise(REPLACED)
    )
    return validated.join(silver_actions, row_keys, "left").select(
        *row_keys, outcome.alias("outcome"), "_reason"
    )
