"""Three-stage pipeline: ingest CSV drop files, rebuild the clean table and write an overview.

The stages share only stored tables, so each can be scheduled and rerun independently.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import conform_columns, union_by_name
from tillhouse.operators.merge import latest_by_key
from tillhouse.operators.validation import split_valid
from tillhouse.plans.ledger import find_pending_files, record_loaded
from tillhouse.sales import reports
from tillhouse.sales.cleaning import type_cells
from tillhouse.sales.quality import profile_measures
from tillhouse.sales.rules import first_failure_rules
from tillhouse.sales.schema import (
    AMOUNT_TYPE,
    LINEAGE_DDL,
    SALE_RAW_COLUMNS,
    SALE_RAW_DDL,
    SALE_KEY,
    SALE_VALUES,
    SALE_VALUES_DDL,
    amount,
)
from tillhouse.sales.tables import ledger_table, monthly_table
from tillhouse.scratch import checkpoint, fan_out
from tillhouse.sources.catalog import Database
from tillhouse.sources.drops import add_load_metadata, list_drops, read_csv_drops
from tillhouse.sources.exports import format_markdown_table, write_csv, write_markdown
from tillhouse.sources.table import Table


class StagedChain:
    """The pipeline's stages and tables under a common root directory.

    ``arrival`` lists the columns that order rows within a load. The last one is the row number
    within a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        arrival: tuple[str, ...] = ("_source_file", "record_no"),
        database: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.arrival = arrival
        self.database = database
        self._row_key = ["_batch_id", arrival[-1]]
        position_ddl = f"{arrival[-1]} bigint"
        raw_ddl = f"{position_ddl}, {SALE_RAW_DDL}, {LINEAGE_DDL}"
        clean_ddl = f"{position_ddl}, {SALE_VALUES_DDL}, importe_total {AMOUNT_TYPE}"
        self.bronze = monthly_table(
            spark, f"{root}/ventas_raw", raw_ddl, F.col("sale.fecha")
        )
        self.quarantine = Table(
            spark,
            f"{root}/ventas_quarantine",
            f"{raw_ddl}, _line string, _reason string",
        )
        self.clean = monthly_table(
            spark, f"{root}/ventas_clean", clean_ddl, F.col("fecha")
        )
        self.ledger = ledger_table(spark, f"{root}/ventas_ledger")

    def ingest(
        self, drop_dir: str, run_time: datetime, listing: DataFrame | None = None
    ) -> None:
        """Stage 1: split new CSV files into bronze and quarantine, exporting rejects per file."""
        listing = listing or list_drops(self.spark, drop_dir)
        pending = find_pending_files(
            self.ledger, listing.filter(F.col("path").endswith(".csv"))
        )
        if pending.has_files:
            records = read_csv_drops(
                self.spark, drop_dir, SALE_RAW_COLUMNS, pending.listing()
            )
            records = add_load_metadata(records.drop("_extra"), run_time)
            validated = first_failure_rules().check(records)
            fan_out(
                validated, self.store_valid, self._store_rejected, self._count_per_file
            )
        self._register(self.bronze, self.quarantine)
        record_loaded(self.ledger, pending, run_time)

    def store_valid(self, validated: DataFrame) -> None:
        """Append valid rows to bronze as raw strings, partitioned by sale month."""
        self.bronze.append_new(split_valid(validated).valid, self._row_key)

    def ingested(self) -> DataFrame:
        """Return all records stored by stage 1, tagged with their destination ``layer``."""
        layers = {"bronze": self.bronze, "quarantine": self.quarantine}
        return union_by_name(
            table.read().withColumn("layer", F.lit(name))
            for name, table in layers.items()
        )

    def refresh_clean(self) -> DataFrame:
        """Stage 2: overwrite the clean table with each sale's latest version, and profile it."""
        version = ["_ingest_ts", *self.arrival]
        typed = type_cells(self.bronze.read()).select(*SALE_VALUES, *version)
        latest = latest_by_key(typed, SALE_KEY, version)
        self.clean.replace(latest.withColumn("importe_total", amount()))
        self._register(self.clean)

        clean = self.clean.read()
        profile = format_markdown_table(profile_measures(clean).coalesce(1))
        write_markdown(
            self.spark, f"{self.root}/perfil.md", ["# Perfil de las ventas", profile]
        )
        return clean

    def write_overview(
        self, run_time: datetime, clean: DataFrame | None = None
    ) -> DataFrame:
        """Stage 3: write the overview report for the clean table and return its metrics."""
        clean = self.clean.read() if clean is None else clean
        metrics = checkpoint(reports.compute_overview_metrics(clean))
        document = reports.render_overview_report(metrics, run_time)
        write_markdown(self.spark, f"{self.root}/panorama.md", document)
        return metrics.select("section", "label", "value")

    def _store_rejected(self, validated: DataFrame) -> None:
        rejected = conform_columns(
            split_valid(validated).rejected, self.quarantine.schema.names
        )
        self.quarantine.append_new(rejected, self._row_key)
        write_csv(rejected, f"{self.root}/exports/rechazos", apart_by="_batch_id")

    def _count_per_file(self, validated: DataFrame) -> None:
        is_valid = F.col("is_valid")
        counts = validated.groupBy("_source_file", "_batch_id").agg(
            F.count_if(is_valid).alias("validas"),
            F.count_if(~is_valid).alias("invalidas"),
        )
        write_csv(counts, f"{self.root}/exports/ultima_carga")

    def _register(self, *tables: Table) -> None:
        Database.create(self.spark, self.root, self.database).add_tables(*tables)
