"""Sales lake tables under a common output directory, and the steps that write them."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.merge import Version, latest_by_key, upsert_newer
from tillhouse.sales import reports, tables
from tillhouse.sales.cleaning import prepare_validated_rows, unpack_quarantine_rows
from tillhouse.sales.metrics import DAILY_SALES_VIEW, PRICE_CAP
from tillhouse.sales.quality import layer_counts
from tillhouse.sales.rules import RuleSet
from tillhouse.sales.schema import (
    LINEAGE,
    LINEAGE_DDL,
    SALE_RAW_COLUMNS,
    SALE_RAW_DDL,
    SALE_KEY,
    amount,
)
from tillhouse.scratch import checkpoint, materialize, scratch_scope
from tillhouse.session import default_settings, run_concurrently
from tillhouse.sources.catalog import Database
from tillhouse.sources.drops import load_order_key
from tillhouse.sources.exports import write_csv, write_markdown
from tillhouse.sources.filesystem import Folder

_REPORT_FILE = "reporte.md"
_PUBLISHED_MARKER = "exports/_PUBLISHED"

# Each task sorts its whole split of validated rows, which expand to many times their Parquet size.
_SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "parquet.block.size": str(8 * 1024**2),
}


class SalesLake:
    """Bronze, quarantine, silver and load ledger tables, with their exports and report.

    ``position`` is ``record_no`` for rows numbered within their drop file. Any other column is
    treated as a global sequence number in arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        position: str = "record_no",
        grain: tables.Grain = tables.Grain.MONTH,
        database: str | None = None,
        buckets: int = 1,
    ):
        self.spark = spark
        self.root = root
        self.position = position
        self.database = database
        self.row_identity = ["_batch_id", position]
        # The batch ID includes the modification time, so a retry reads the same partition.
        self.bronze = tables.log_table(
            spark,
            f"{root}/raw_ventas",
            f"{position} bigint, {SALE_RAW_DDL}, corrupt boolean, _extra map<string,string>, "
            f"_line string, mtime timestamp, {LINEAGE_DDL}, {tables.LABEL_DDL}",
            time="mtime",
        )
        self.quarantine = tables.quarantine_table(
            spark, f"{root}/quarantine_ventas", position
        )
        self.silver = tables.sales_table(
            spark,
            f"{root}/clean_ventas",
            tables.AMOUNT_DDL,
            f"nombre_producto string, {position} bigint, _source_file string, _batch_id string",
            grain=grain,
            buckets=buckets,
        )
        self.ledger = tables.ledger_table(spark, f"{root}/load_ledger")
        self.logs = self.bronze, self.quarantine, self.ledger
        self.snapshot_path = f"{root}/exports/clean_ventas"
        self.rejects_path = f"{root}/exports/ventas_invalidas"
        self.report_path = f"{root}/{_REPORT_FILE}"

    def store_bronze(self, records: DataFrame, manifest: DataFrame) -> None:
        """Idempotently append records from the manifest's files to bronze."""
        self.bronze.append_new(records, self.row_identity, batches=manifest)

    def bronze_of(self, manifest: DataFrame) -> DataFrame:
        """Read bronze records for the manifest's files. A first load needs no partition pruning."""
        bronze = (
            self.bronze.read_touched(manifest)
            if self.ledger.exists()
            else self.bronze.read()
        )
        return bronze.join(manifest.select("_batch_id"), "_batch_id", "left_semi")

    def load(self, raw: DataFrame, rules: RuleSet) -> None:
        """Quarantine invalid rows and upsert the latest valid version of each sale."""
        self.route(raw, rules, self.store_rejected, self.store_valid)

    def route(
        self, raw: DataFrame, rules: RuleSet, *sinks: Callable[[DataFrame], None]
    ) -> None:
        """Parse and validate once, then pass the ``prepare_validated_rows`` output to each sink."""
        with scratch_scope(), default_settings(raw.sparkSession, _SMALL_SPLIT_CONF):
            validated = materialize(
                prepare_validated_rows(rules.check(raw), self.position)
            )
            run_concurrently(self.spark, *[partial(sink, validated) for sink in sinks])

    def store_rejected(self, validated: DataFrame) -> None:
        """Idempotently append rows that failed validation to the quarantine table."""
        self.quarantine.append_new(validated.filter("NOT is_valid"), self.row_identity)

    def order_within_load(self) -> Version:
        """Return the tie-breaking sort keys for rows with the same ingest time."""
        return (
            [*load_order_key(), self.position]
            if self.position == "record_no"
            else [self.position]
        )

    def store_valid(self, validated: DataFrame, stored_wins_ties: bool = False) -> None:
        """Upsert the latest valid version of each sale into silver.

        The result is independent of call order unless ``stored_wins_ties`` is set, in which case
        an existing row takes precedence over incoming rows with the same ingest time.
        """
        version = ["_ingest_ts", *self.order_within_load()]
        valid = validated.filter("is_valid").select(
            *SALE_RAW_COLUMNS, self.position, *LINEAGE
        )
        latest = latest_by_key(valid, SALE_KEY, version).withColumn("importe", amount())
        self.upsert_silver(latest, version[:1] if stored_wins_ties else version)

    def upsert_silver(self, updates: DataFrame, version: Version) -> None:
        """Insert new sales and update existing ones if the incoming version is strictly higher."""
        self.silver.merge(
            updates, partial(upsert_newer, keys=SALE_KEY, version=version)
        )

    def publish(
        self,
        rules: RuleSet,
        write_report: Callable[[], DataFrame],
        report_key: str = "",
    ) -> DataFrame:
        """Refresh the SQL tables, both exports and a report, and return the report's metrics.

        ``report_key`` identifies any other report inputs, so ``is_published`` can detect changes.
        """
        root = Folder(self.spark, self.root)
        state = self._state(report_key)
        root.write_lines(_PUBLISHED_MARKER, [])
        export_rejected = partial(self.export_rejected, rules.gives_reasons)
        steps = write_report, self.register, export_rejected, self.export_snapshot
        metrics = run_concurrently(self.spark, *steps)[0]
        root.write_lines(_PUBLISHED_MARKER, state)
        return metrics

    def is_published(self, report_key: str = "") -> bool:
        """Return whether the exports and report match the layers, whichever job wrote last."""
        return Folder(self.spark, self.root).read_lines(
            _PUBLISHED_MARKER
        ) == self._state(report_key)

    def _state(self, report_key: str) -> list[str]:
        layers = self.bronze, self.quarantine, self.silver
        return [report_key, *[table.revision() for table in layers]]

    def export_rejected(self, with_reasons: bool = True) -> None:
        """Export quarantined rows as CSV for the people who fix the source feeds."""
        columns = [*SALE_RAW_COLUMNS, self.position, *LINEAGE, "_line"]
        reason_columns = ["_reason"] if with_reasons else []
        write_csv(
            unpack_quarantine_rows(self.quarantine.read()).select(
                *columns, *reason_columns
            ),
            self.rejects_path,
        )

    def export_snapshot(self) -> None:
        """Export silver as plain Parquet for readers that need isolation from running merges."""
        snapshot = self.silver.read().select(*SALE_RAW_COLUMNS, "importe", *LINEAGE)
        snapshot.write.mode("overwrite").parquet(self.snapshot_path)

    def register(self) -> Database:
        """Create the missing SQL tables and the daily view, and refresh those that exist."""
        database = Database.create(self.spark, self.root, self.database)
        database.add_tables(self.bronze, self.quarantine, self.silver)
        database.add_view("ventas_diarias", DAILY_SALES_VIEW, self.silver.name)
        return database

    def file_counts(self) -> DataFrame:
        """Return row counts per layer for each file in the ledger, with zeros for empty files."""
        layers = self.bronze.read(), self.silver.read(), self.quarantine.read()
        files = self.ledger.read().select("_source_file").distinct()
        return files.join(
            layer_counts(*layers, files.columns), files.columns, "left"
        ).fillna(0)

    def load_summary(
        self, cap: float = PRICE_CAP, labels: Sequence[str] = ()
    ) -> DataFrame:
        """Return the file count, row counts per layer and silver revenue for each ``load_label``.

        Also includes revenue from rows within the price cap and the count of rows above it. The
        given ``labels`` are included even if they loaded nothing.
        """
        label = F.col("_load_label").alias("load_label")
        one = F.lit(1)
        within_cap = F.col("precio_unitario") <= cap
        silver = self.silver.read()
        batch_totals = silver.groupBy("_batch_id").agg(
            F.count("*").alias("plata"),
            F.sum("importe").alias("ingresos"),
            F.sum(F.when(within_cap, F.col("importe"))).alias("ingresos_bajo_tope"),
            F.count_if(~within_cap).alias("sobre_tope"),
        )
        files = self.ledger.read().select(label, "_batch_id", one.alias("ficheros"))
        requested_labels = F.explode(F.array(*map(F.lit, labels)).cast("array<string>"))
        parts = [
            self.spark.range(1, numPartitions=1).select(
                requested_labels.alias("load_label")
            ),
            files.join(batch_totals, "_batch_id", "left"),
            self.bronze.read().select(label, one.alias("bronce")),
            self.quarantine.read().select(label, one.alias("cuarentena")),
        ]
        count_fields = [
            (name, "bigint") for name in ("ficheros", "bronce", "cuarentena")
        ]
        metric_fields = count_fields + batch_totals.drop("_batch_id").dtypes
        sums = [
            zero_if_null(F.sum(name)).cast(dtype).alias(name)
            for name, dtype in metric_fields
        ]
        return union_by_name(parts).groupBy("load_label").agg(*sums)

    def locations(self) -> dict[str, str]:
        """Return output paths keyed by their report labels."""
        return {
            "tabla de plata": self.silver.path,
            "tabla de cuarentena": self.quarantine.path,
            "exportaciones": f"{self.root}/exports",
        }

    def write_report(
        self,
        run_time: datetime,
        bronze: DataFrame | None = None,
        cap: float = PRICE_CAP,
    ) -> DataFrame:
        """Write the main report from the stored layers and return its metrics.

        Pass ``bronze`` if the raw rows are stored outside the lake.
        """
        bronze = self.bronze.read() if bronze is None else bronze
        metrics = reports.compute_sales_metrics(
            bronze, self.silver.read(), self.quarantine.read(), cap
        )
        document = reports.render_sales_report(metrics, self.locations(), run_time, cap)
        write_markdown(self.spark, self.report_path, document)
        return metrics.select("section", "label", "value")

    def write_full_report(
        self, run_time: datetime, bronze: DataFrame | None = None
    ) -> DataFrame:
        """Write the report that lists every product and day, and return its two tables."""
        bronze = self.bronze.read() if bronze is None else bronze
        silver = self.silver.read()
        report_tables = checkpoint(reports.compute_full_report_tables(silver))
        row_counts = layer_counts(bronze, silver, self.quarantine.read(), by=[])
        document = reports.render_full_report(
            report_tables, row_counts, self.locations(), run_time
        )
        write_markdown(self.spark, self.report_path, document)
        return report_tables
