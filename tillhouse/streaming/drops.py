"""Ingest drop files in micro-batches as they arrive."""

import logging
import time
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain
from threading import Thread
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.drop_etl import ingest_bronze
from tillhouse.plans.lake import SalesLake
from tillhouse.plans.ledger import record_loaded
from tillhouse.sales.rules import RuleSet
from tillhouse.session import (
    default_settings,
    get_listing_settings,
    create_session_with_defaults,
)
from tillhouse.sources.drops import FORMATS, is_drop
from tillhouse.sources.files import build_file_listing, iter_file_batches
from tillhouse.sources.filesystem import Folder
from tillhouse.streaming.runner import UNLIMITED_FILE_AGE_OPTIONS, Schedule

# Polling interval for hidden files, which Spark's file source ignores.
HIDDEN_POLL_SECONDS = 10.0

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Micro-batches are small, so let AQE coalesce the shuffle partitions of cached plans.
_BATCH_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def watch_files(
    spark: SparkSession, source_dir: str, pattern: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path``, ``size_bytes`` and ``mtime`` of new files without opening them.

    Spark lists each micro-batch's files using the settings of the session that defined the source,
    by default with one task per file. The source is therefore defined in a dedicated session and
    shared through a global temp view with the caller's session, where the query runs.
    """
    is_mounted = Folder(spark, source_dir).mounted_path is not None
    listing_session = create_session_with_defaults(
        spark, get_listing_settings(spark, files_per_batch, is_mounted)
    )
    files_df = (
        listing_session.readStream.format("binaryFile")
        .schema(_BINARY_FILE_DDL)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
        .load(source_dir)
        .select(
            F.substring_index("path", "/", -1).alias("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("mtime"),
        )
    )
    database = spark.conf.get("spark.sql.globalTempDatabase")
    view = f"landing_{uuid4().hex}"
    files_df.createGlobalTempView(view)
    try:
        return spark.readStream.table(f"{database}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def ingest_drops(
    lake: SalesLake,
    drop_dir: str,
    rules: RuleSet,
    schedule: Schedule,
    files_per_batch: int = 10_000,
    label: str | None = None,
    inventory_df: DataFrame | None = None,
) -> StreamingQuery:
    """Stream files from the drop directory into the bronze, quarantine and silver tables.

    A record's ingestion time is its file's modification time, so silver is independent of file
    arrival order. Files must arrive by atomic rename and must not be modified afterwards.
    The stream shares the ledger with the batch job, so either can take over from the other.
    ``inventory_df`` (``path``, ``mtime``) overrides modification times if the storage rounds them.
    """
    spark = lake.spark
    drops = Folder(spark, drop_dir)
    signals = Folder(spark, f"{schedule.checkpoint}/signals")

    def ingest_batch(batch_df: DataFrame) -> None:
        new_files = filter(is_drop, chain.from_iterable(iter_file_batches(batch_df)))
        entries = chain(map(drops.with_exact_time, new_files), drops.hidden_files())
        listing_df = build_file_listing(spark, entries)
        if inventory_df is not None:
            exact_mtimes_df = inventory_df.select("path", F.col("mtime").alias("exact"))
            listing_df = listing_df.join(exact_mtimes_df, "path", "left")
            listing_df = listing_df.withColumn("mtime", F.coalesce("exact", "mtime"))
        with default_settings(spark, _BATCH_SETTINGS):
            delivery = ingest_bronze(lake, drop_dir, F.col("mtime"), label, listing_df)
            if delivery.has_files:
                lake.load(lake.bronze_of(delivery.manifest), rules)
                record_loaded(
                    lake.ledger, delivery, datetime.now(UTC), label, F.col("mtime")
                )

    signals.create()
    _signal_hidden_drops(drops, signals)
    visible_files_df = watch_files(
        spark, drop_dir, f"*.{{{','.join(FORMATS)}}}", files_per_batch
    )
    stream_df = visible_files_df.union(
        watch_files(spark, signals.location, "*", files_per_batch)
    )
    query = schedule.for_each_batch(stream_df, ingest_batch, appends_to=lake.logs)
    if schedule.interval:
        Thread(
            target=_poll_hidden_drops, args=(query, drops, signals), daemon=True
        ).start()
    return query


def _signal_hidden_drops(drops: Folder, signals: Folder) -> None:
    """Trigger a micro-batch if hidden drop files, such as ``_late.csv``, have changed.

    Spark's file source ignores hidden files, so the stream also watches the ``signals`` directory,
    which gets one marker file per distinct fingerprint of the hidden file listing.
    """
    hashes = (
        sha256(repr(entry).encode()) for entry in drops.hidden_files() if is_drop(entry)
    )
    fingerprint = sum(int(digest.hexdigest(), 16) for digest in hashes)
    if fingerprint and not signals.exists(marker_name := f"{fingerprint:x}"):
        signals.write_lines(marker_name, [marker_name])


def _poll_hidden_drops(query: StreamingQuery, drops: Folder, signals: Folder) -> None:
    while query.isActive:
        try:
            _signal_hidden_drops(drops, signals)
        except (OSError, Py4JJavaError):
            logging.getLogger(__name__).exception(
                "Could not look for hidden drops; trying again"
            )
        time.sleep(HIDDEN_POLL_SECONDS)
