"""The main ETL job: load a folder of CSV and NDJSON drops into every layer and write the report.

Each step is idempotent and the ledger is written last, so a run that fails at any point can be
completed by rerunning it.
"""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.lake import SalesLake
from tillhouse.plans.ledger import PendingLoad, find_pending_files, record_loaded
from tillhouse.sales.metrics import PRICE_CAP
from tillhouse.sales.rules import Limits, RuleSet, strict_rules
from tillhouse.sales.schema import SALE_RAW_COLUMNS
from tillhouse.scratch import scratch_scope
from tillhouse.sources.drops import (
    add_load_metadata,
    build_drop_manifest,
    list_drops,
    read_batch,
)
from tillhouse.sources.files import build_file_listing

ProgressCallback = Callable[[str], None]


def log_progress(step: str) -> None:
    logging.getLogger(__name__).info("Finished step: %s", step)


def run_sales_etl(
    spark: SparkSession,
    drop_dir: str,
    output: str | SalesLake,
    run_time: datetime | None = None,
    limits: Limits | None = None,
    rules: RuleSet | None = None,
    cap: float = PRICE_CAP,
    on_step: ProgressCallback = log_progress,
    label: str | None = None,
    listing: DataFrame | None = None,
) -> SalesLake:
    """Load the new drops, then refresh the SQL tables, exports and report if they are stale.

    ``rules`` defaults to the strict rules within ``limits``, which accept dates up to the day of
    ``run_time``. ``on_step`` is called with the name of each completed step. ``label`` tags the
    load in bronze, quarantine and the ledger; files are identified by hash, so each is loaded only
    once regardless of label. Pass a ``listing``, such as a bucket inventory, to avoid listing the
    directory.
    """
    lake = SalesLake(spark, output) if isinstance(output, str) else output
    run_time = run_time or datetime.now(UTC)
    rules = rules or strict_rules(
        limits or Limits(as_of=run_time.astimezone(UTC).date())
    )

    pending_load = ingest_bronze(lake, drop_dir, run_time, label, listing)
    _load_silver_and_quarantine(lake, pending_load, run_time, rules, on_step)
    publish_key = f"cap {float(cap)}"
    if lake.is_published(publish_key):
        lake.register()
    else:
        lake.publish(rules, lambda: lake.write_report(run_time, cap=cap), publish_key)
        on_step("report")
    record_loaded(lake.ledger, pending_load, run_time, label)
    on_step("ledger")
    return lake


def load_new_files(
    lake: SalesLake,
    drop_dir: str,
    run_time: datetime,
    rules: RuleSet,
    on_step: ProgressCallback = log_progress,
    label: str | None = None,
    listing: DataFrame | None = None,
) -> int:
    """Incrementally load new or changed drops into the tables, and return the number of files.

    Skips the exports and report, so the cost scales with the new data rather than the full history.
    """
    pending_load = ingest_bronze(lake, drop_dir, run_time, label, listing)
    _load_silver_and_quarantine(lake, pending_load, run_time, rules, on_step)
    record_loaded(lake.ledger, pending_load, run_time, label)
    on_step("ledger")
    return pending_load.manifest.count()


def ingest_bronze(
    lake: SalesLake,
    drop_dir: str,
    ingest_time: datetime | Column,
    label: str | None = None,
    listing: DataFrame | None = None,
) -> PendingLoad:
    """Append all pending drops to bronze in batches, and return the load listing those files."""
    spark = lake.spark
    pending_load = find_pending_files(
        lake.ledger, listing or list_drops(spark, drop_dir)
    )
    for batch in pending_load.batches():
        with scratch_scope():
            records = add_load_metadata(
                read_batch(spark, drop_dir, SALE_RAW_COLUMNS, batch), ingest_time, label
            )
            lake.store_bronze(
                records, build_drop_manifest(build_file_listing(spark, batch))
            )
    return pending_load


def _load_silver_and_quarantine(
    lake: SalesLake,
    pending_load: PendingLoad,
    run_time: datetime,
    rules: RuleSet,
    on_step: ProgressCallback,
) -> None:
    """Route a pending load from bronze to quarantine and silver, in one merge for all batches."""
    if not pending_load.has_files:
        return
    on_step("bronze")

    def store_rejected(validated: DataFrame) -> None:
        lake.store_rejected(validated)
        on_step("quarantine")

    def store_valid(validated: DataFrame) -> None:
        # Bronze rows from an interrupted run have an earlier timestamp, which must not affect ordering.
        lake.store_valid(
            validated.withColumn("_ingest_ts", F.lit(run_time)), stored_wins_ties=True
        )
        on_step("silver")

    lake.route(
        lake.bronze_of(pending_load.manifest), rules, store_rejected, store_valid
    )
