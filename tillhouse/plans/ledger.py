"""Track which drop files have been loaded and which are still pending."""

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_by_name
from tillhouse.scratch import materialize
from tillhouse.sources.drops import add_load_metadata, build_drop_manifest
from tillhouse.sources.files import FILE_COLUMNS, iter_file_batches
from tillhouse.sources.filesystem import FileEntry
from tillhouse.sources.table import Table

_FILE_STATE_COLUMNS = ["_source_file", "size_bytes", "mtime"]


class PendingLoad(NamedTuple):
    """A manifest of files to load together, with a flag for whether it is non-empty."""

    manifest: DataFrame
    has_files: bool

    def listing(self) -> DataFrame:
        return self.manifest.select(*_FILE_STATE_COLUMNS).toDF(*FILE_COLUMNS)

    def batches(self) -> Iterator[list[FileEntry]]:
        return iter_file_batches(self.listing())


def find_pending_files(ledger: Table, listing: DataFrame) -> PendingLoad:
    """Return drop files with no ledger entry for their current size and modification time."""
    manifest = build_drop_manifest(listing)
    if ledger.exists():
        # Without the merge hint, every load would collect and broadcast the whole growing ledger.
        manifest = materialize(
            manifest.join(ledger.read().hint("merge"), _FILE_STATE_COLUMNS, "left_anti")
        )
    return PendingLoad(manifest, not manifest.isEmpty())


def file_status(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the load status of each file in the manifest or the ledger.

    The status is ``new``, ``changed`` (modified since loading), ``loaded`` (up to date) or
    ``gone``. Each row also has the file's current size, modification time and last load time.
    """
    is_present = F.col("present")
    is_loaded = F.col("loaded_at").isNotNull()
    sources = [
        manifest.select(*_FILE_STATE_COLUMNS),
        ledger.select(*_FILE_STATE_COLUMNS, "loaded_at"),
    ]
    file_states = (
        union_by_name(sources)
        .groupBy(*_FILE_STATE_COLUMNS)
        .agg(
            F.bool_or(~is_loaded).alias("present"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )
    status = (
        F.when(~F.bool_or(is_present), "gone")
        .when(F.bool_or(is_present & is_loaded), "loaded")
        .when(F.bool_or(is_loaded), "changed")
        .otherwise("new")
    )
    return file_states.groupBy("_source_file").agg(
        status.alias("status"),
        *[
            F.max(F.when(is_present, F.col(name))).alias(name)
            for name in ("size_bytes", "mtime")
        ],
        F.max("loaded_at").alias("loaded_at"),
    )


def record_loaded(
    ledger: Table,
    pending: PendingLoad,
    run_time: datetime,
    label: str | None = None,
    ingest_time: Column | None = None,
) -> None:
    """Mark the pending files as loaded. Call only after all layers have been written.

    ``ingest_time`` is the timestamp used to deduplicate their records; it defaults to ``run_time``.
    """
    if pending.has_files:
        effective_ingest_time = run_time if ingest_time is None else ingest_time
        entries = add_load_metadata(pending.manifest, effective_ingest_time, label)
        ledger.append(entries.withColumn("loaded_at", F.lit(run_time)))
