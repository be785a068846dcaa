"""Start streaming queries with checkpoint, trigger and state store settings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.scratch import scratch_scope
from tillhouse.session import default_settings, file_io_settings
from tillhouse.sources.table import Table

# There is no watermark by default, so state is unbounded. RocksDB keeps it off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, the file source ignores files over a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"30 seconds"``, the query runs until stopped. Without one, it
    processes the available data and terminates. Every ``compact_every`` micro-batches, it compacts
    small files in the tables it appends to.
    """

    checkpoint: str
    interval: str | None = None
    compact_every: int = 100

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query, resuming from its checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with default_settings(spark, _STATE_SETTINGS), file_io_settings(spark):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame], None],
        output_mode: str = "append",
        appends_to: Sequence[Table] = (),
    ) -> StreamingQuery:
        """Call ``write_batch`` on each micro-batch. A failed batch is replayed on restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                write_batch(batch_df)
            if (batch_id + 1) % self.compact_every == 0:
                for table in appends_to:
                    table.compact()

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        return self.start(stream_df.sparkSession, writer)


def read_parquet_stream(
    spark: SparkSession, source_dir: str, ddl: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using an explicit schema."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(ddl)
        .options(**rate_limit_options, **UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(source_dir)
    )
