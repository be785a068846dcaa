"""Version history of every sale, with lineage to the source file and record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import with_neighbours
from tillhouse.plans.lake import SalesLake
from tillhouse.sales import tables
from tillhouse.sales.cleaning import valid_sales
from tillhouse.sales.rules import RuleSet
from tillhouse.sales.schema import LINEAGE, MEASURES, SALE_KEY, SALE_VALUES
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.drops import load_order_key

_VERSION_COLUMNS = (*SALE_VALUES, *LINEAGE, "record_no")
_HISTORY_DDL = (
    "_source_file string, record_no bigint, _batch_id string, version bigint, kind string, "
    "replaced_by_file string, replaced_by_record bigint, replaced_at timestamp"
)


class SaleHistory:
    """Sales version history for a lake loaded from drop files.

    Each valid bronze record is a ``version`` of its sale, numbered from 1 in the order used to
    deduplicate silver. Its ``kind`` is ``first``, ``repeat`` (measures unchanged) or
    ``correction``, and it references the record that superseded it.
    """

    def __init__(self, lake: SalesLake):
        self.lake = lake
        layout = tables.infer_partition_layout(list(lake.silver.partitions))
        path = f"{lake.root}/historial_ventas"
        self.versions = tables.sales_table(lake.spark, path, _HISTORY_DDL, **layout)
        self.ledger = tables.ledger_table(lake.spark, f"{lake.root}/historial_ledger")

    def update(self, rules: RuleSet) -> None:
        """Add records from the files loaded since the last update.

        ``rules`` must match the rules used for those loads. Only affected sales are renumbered.
        The history ledger is written last, so an interrupted update is safe to retry.
        """
        with scratch_scope():
            loaded_files = self.lake.ledger.read().filter("_batch_id IS NOT NULL")
            new_files = materialize(
                loaded_files.join(self.ledger.read(), "_batch_id", "left_anti")
            )
            if new_files.isEmpty():
                return
            # After an interrupted run, only the ledger has the ingest time used for deduplication.
            ingest_times = new_files.select("_batch_id", "_ingest_ts")
            records = (
                self.lake.bronze_of(new_files)
                .drop("_ingest_ts")
                .join(ingest_times, "_batch_id")
            )
            new_records = valid_sales(rules.check(records)).select(*_VERSION_COLUMNS)
            self.versions.merge(materialize(new_records), self._extended)
            self.ledger.append(new_files)

    def _extended(self, history: DataFrame, new_records: DataFrame) -> DataFrame:
        join_keys = list(SALE_KEY)
        affected_keys = new_records.select(join_keys).distinct()
        existing = history.join(affected_keys, join_keys, "left_semi")
        records = existing.select(*_VERSION_COLUMNS).union(
            new_records.select(*_VERSION_COLUMNS)
        )
        renumbered = number_versions(records.distinct()).withColumns(
            self.versions.partitions
        )
        unaffected = history.join(affected_keys, join_keys, "left_anti")
        return unaffected.unionByName(renumbered, allowMissingColumns=True)


def number_versions(records: DataFrame) -> DataFrame:
    """Add ``version``, ``kind`` and ``replaced_*``. Requires all typed records of each sale."""
    ranked = records.withColumn("_format_rank", load_order_key()[0])
    order_by = ["_ingest_ts", "_format_rank", "_source_file", "record_no", "_batch_id"]
    versioned = with_neighbours(
        ranked, SALE_KEY, order_by, "version", "previous", "next"
    )
    same_units, same_price = (
        F.col(name) == F.col("previous")[name] for name in MEASURES
    )
    kind = F.when(F.col("version") == 1, "first").when(
        same_units & same_price, "repeat"
    )
    return versioned.select(
        *records.columns,
        "version",
        kind.otherwise("correction").alias("kind"),
        F.col("next._source_file").alias("replaced_by_file"),
        F.col("next.record_no").alias("replaced_by_record"),
        F.col("next._ingest_ts").alias("replaced_at"),
    )
