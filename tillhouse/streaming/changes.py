"""Apply a streaming change data capture (CDC) feed to a sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.merge import latest_changes
from tillhouse.plans.maintenance import CHANGE_ORDER, make_cdc_merge
from tillhouse.sales.schema import SALE_KEY, SALE_VALUES_DDL
from tillhouse.sales.tables import conform_sales_to_schema
from tillhouse.sources.table import Table
from tillhouse.streaming.runner import Schedule, read_parquet_stream

CHANGE_DDL = f"change_id bigint, op string, {SALE_VALUES_DDL}, _ingest_ts timestamp"


def read_changes(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CDC records from a directory of Parquet files."""
    return read_parquet_stream(spark, source_dir, CHANGE_DDL, files_per_batch)


def apply_change_stream(
    changes_df: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Merge a CDC stream into a sales table, handling out-of-order changes.

    The state store keeps the latest change for every sale seen so far, including deletes, so a
    late-arriving change cannot overwrite a newer one or restore a deleted sale.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        table.merge_changes(
            conform_sales_to_schema(table, batch_df), make_cdc_merge(table)
        )

    return schedule.for_each_batch(
        latest_changes(changes_df, SALE_KEY, CHANGE_ORDER), merge_batch, "update"
    )
