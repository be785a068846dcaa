"""A small star schema: the product dimension, the sales fact, their views and their report."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import PRICE_TYPE
from tillhouse.operators.merge import (
    DELETE,
    apply_changes,
    replace_by_key,
    upsert_newer,
)
from tillhouse.operators.validation import split_valid
from tillhouse.sales import metrics, products, reports, tables
from tillhouse.sales.cleaning import (
    ARRIVAL_ORDER,
    prepare_validated_rows,
    unpack_quarantine_rows,
)
from tillhouse.sales.rules import PRODUCT_UNKNOWN, warehouse_rules
from tillhouse.sales.schema import LINEAGE, SALE_RAW_COLUMNS, SALE_KEY, SALE_VALUES
from tillhouse.scratch import checkpoint, materialize, scratch_scope
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Database
from tillhouse.sources.drops import list_drops, read_drops
from tillhouse.sources.exports import write_markdown
from tillhouse.sources.table import Table

_PRODUCT_DDL = "id_producto string, nombre string, categoria string"
_ORIGIN_DDL = "row_id bigint, _source_file string"
_SALE_ROW = ["_batch_id", "row_id"]
_SHOWN_IN_FACT = ("nombre", "categoria")

# A stored dimension of up to this size is broadcast during a refresh.
_SMALL_DIMENSION_BYTES = 8 * 1024 * 1024

# File name prefix of catalog drops, and alternative headers for two of their columns.
_CATALOG_PREFIX = "productos"
_CATALOG_SYNONYMS = {"id_producto": "id", "categoria": "categoría"}


class Warehouse:
    """Warehouse tables under one folder. Deduplication keeps the latest row by ``arrival``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        arrival: Sequence[str] = ARRIVAL_ORDER,
    ):
        self.spark = spark
        self.root = root
        self.database = database
        self.arrival = arrival
        self.dimension = Table(
            spark,
            f"{root}/dim_producto",
            f"{_PRODUCT_DDL}, precio_lista {PRICE_TYPE}, _ingest_ts timestamp, {_ORIGIN_DDL}",
        )
        self.rejected_products = Table(
            spark,
            f"{root}/quarantine_productos",
            f"row_id bigint, {_PRODUCT_DDL}, precio_lista string, "
            "_ingest_ts timestamp, _source_file string, _reason string",
        )
        self.fact = tables.sales_table(
            spark,
            f"{root}/fact_ventas",
            "nombre string, categoria string",
            tables.AMOUNT_DDL,
            f"{_ORIGIN_DDL}, _batch_id string",
            grain=tables.Grain.DAY,
        )
        self.rejected_sales = tables.quarantine_table(
            spark, f"{root}/quarantine_fact", "row_id"
        )
        self.report_path = f"{root}/almacen.md"

    def load(self, catalog: DataFrame, sales: DataFrame) -> Database:
        """Load the raw catalog and raw sales, then refresh the SQL tables and views.

        Reloaded sales are revalidated and move between the fact table and quarantine as needed.
        """
        dimension = self.load_catalog(catalog)
        with scratch_scope():
            validated = materialize(
                prepare_validated_rows(
                    products.validate_sales(sales, dimension), "row_id"
                )
            )

            def write_fact() -> None:
                self._withdraw(validated.filter(F.col("_reason") == PRODUCT_UNKNOWN))
                self.fact.merge(
                    self._fact_rows(validated), partial(replace_by_key, keys=SALE_KEY)
                )

            run_concurrently(
                self.spark, lambda: self._quarantine(validated), write_fact
            )
        return self.register()

    def load_catalog(self, catalog: DataFrame) -> DataFrame:
        """Rebuild and return the dimension from the full catalog, quarantining invalid rows."""
        validated = products.validate_catalog(catalog)
        run_concurrently(
            self.spark,
            lambda: self.rejected_products.replace(split_valid(validated).rejected),
            lambda: self.dimension.replace(
                products.build_dimension(validated, self.arrival)
            ),
        )
        return self.dimension.read().drop("row_id", "_source_file")

    def load_fact(self, sales: DataFrame) -> None:
        """Upsert a batch's valid sales by key, overwriting stored rows even if they are newer."""
        batch = self._fact_rows(
            prepare_validated_rows(warehouse_rules().check(sales), "row_id")
        )
        self.fact.merge(batch, partial(replace_by_key, keys=SALE_KEY))

    def refresh_catalog(self, catalog_updates: DataFrame) -> Database:
        """Apply new raw catalog rows to the dimension, fact and quarantine tables.

        Sales quarantined only for an unknown product are upserted into the fact table, by their
        original arrival order, once the product is listed. Amounts never change. Each step works
        from stored state rather than the delta, so the next refresh completes an interrupted one.
        """
        validated = products.validate_catalog(catalog_updates)
        versions = products.build_dimension(validated, self.arrival)
        merged = upsert_newer(
            self.dimension.read(), versions, ["id_producto"], self.arrival
        )
        self.dimension.replace(merged)
        catalog_row_key = ["_source_file", "_ingest_ts", "row_id"]
        self.rejected_products.append_new(
            split_valid(validated).rejected, catalog_row_key
        )
        with scratch_scope():
            revalidated = materialize(self._newly_listed_sales())
            # Write the fact first: a failure may leave a row in both tables but never loses it.
            self._refresh_fact(self._fact_rows(revalidated))
            self._quarantine(revalidated)
        return self.register()

    def sale_status(
        self, sales: DataFrame, *extra_cols: str, lasting: bool = False
    ) -> DataFrame:
        """Return each loaded raw sale's status, plus name, category and amount for fact rows.

        The ``status`` is ``fact``, ``superseded``, ``unknown_product`` or ``invalid``. Columns in
        ``extra_cols`` are passed through. With ``lasting``, only the status is added, and it is
        materialized so that later table changes do not affect it. That result can be passed back
        in as ``sales``, and is then shuffled only once.
        """
        reason = F.col("_reason")
        status = F.when(reason == PRODUCT_UNKNOWN, "unknown_product").otherwise(
            "invalid"
        )
        rejected = self.rejected_sales.read().select(*_SALE_ROW, status.alias("status"))
        stored = self.fact.read().select(
            *_SALE_ROW, F.lit("fact").alias("status"), *_SHOWN_IN_FACT, "importe"
        )
        statuses = stored.unionByName(rejected, allowMissingColumns=True)
        if lasting:
            statuses = materialize(statuses.select(*_SALE_ROW, "status"))
        requested = sales.select(*_SALE_ROW, *extra_cols)
        return requested.join(statuses, _SALE_ROW, "left").fillna(
            "superseded", "status"
        )

    def _fact_rows(self, validated: DataFrame) -> DataFrame:
        sales = validated.select(
            F.struct(*SALE_VALUES).alias("sale"), "is_valid", "row_id", *LINEAGE
        )
        return products.build_fact(sales, self.dimension.read(), self.arrival)

    def _quarantine(self, validated: DataFrame) -> None:
        """Remove existing quarantine entries for these rows and insert the ones now invalid."""
        rejected = validated.filter("NOT is_valid").withColumns(
            self.rejected_sales.partitions
        )

        def replace_entries(stored: DataFrame) -> DataFrame:
            unmatched = stored.join(validated.select(_SALE_ROW), _SALE_ROW, "left_anti")
            return unmatched.unionByName(rejected.select(stored.columns))

        self.rejected_sales.rewrite(validated, replace_entries)

    def _withdraw(self, orphans: DataFrame) -> None:
        """Delete previously loaded fact rows whose product is no longer in the dimension."""
        if self.fact.exists():
            stored = self.fact.read_touched(orphans).join(
                orphans, _SALE_ROW, "left_semi"
            )
            deletes = stored.withColumn("op", F.lit(DELETE))
            self.fact.merge(deletes, partial(apply_changes, keys=SALE_KEY))

    def _newly_listed_sales(self) -> DataFrame:
        """Revalidate and return the quarantined sales whose product is now in the dimension."""
        is_unknown_product = F.col("_reason").contains(PRODUCT_UNKNOWN)
        quarantined = unpack_quarantine_rows(
            self.rejected_sales.read().filter(is_unknown_product)
        )
        validated = products.validate_sales(quarantined, self.dimension.read())
        return prepare_validated_rows(validated, "row_id").filter(~is_unknown_product)

    def _refresh_fact(self, updates: DataFrame) -> None:
        """Rewrite the daily partitions that have incoming sales or a stale name or category.

        An incoming sale can only match stored rows of the same product, so other products' rows
        are not shuffled as long as the dimension is small enough to broadcast.
        """
        attributes = F.struct(*_SHOWN_IN_FACT)
        current = self.dimension.read().select("id_producto", attributes.alias("now"))
        stale = (
            self.fact.read()
            .join(current, "id_producto")
            .filter(attributes != F.col("now"))
        )
        affected_ids = materialize(updates.select("id_producto").distinct())
        if (
            can_broadcast := self.dimension.folder.size_bytes()
            <= _SMALL_DIMENSION_BYTES
        ):
            current, affected_ids = F.broadcast(current), F.broadcast(affected_ids)

        def refresh_attributes(stored: DataFrame) -> DataFrame:
            latest = {
                name: F.coalesce("now", attributes)[name] for name in _SHOWN_IN_FACT
            }
            return (
                stored.join(current, "id_producto", "left")
                .withColumns(latest)
                .drop("now")
            )

        def upsert_affected(stored: DataFrame) -> DataFrame:
            existing = refresh_attributes(
                stored.join(affected_ids, "id_producto", "left_semi")
            )
            return upsert_newer(existing, updates, SALE_KEY, self.arrival)

        def refresh_unaffected(stored: DataFrame) -> DataFrame:
            return refresh_attributes(
                stored.join(affected_ids, "id_producto", "left_anti")
            )

        days = stale.select("fecha").union(updates.select("fecha"))
        if can_broadcast:
            self.fact.rewrite(days, upsert_affected, in_place=refresh_unaffected)
            self.fact.compact()
        else:
            self.fact.rewrite(
                days, lambda df: upsert_affected(df).unionByName(refresh_unaffected(df))
            )

    def register(self) -> Database:
        """Create the missing SQL tables and both daily views, and refresh those that exist."""
        database = Database.create(self.spark, self.root, self.database)
        database.add_tables(
            self.dimension, self.fact, self.rejected_products, self.rejected_sales
        )
        database.add_view("ventas_diarias", metrics.DAILY_SALES_VIEW, self.fact.name)
        database.add_view(
            "ventas_diarias_producto", metrics.DAILY_PRODUCT_VIEW, self.fact.name
        )
        return database

    def write_report(self, run_time: datetime) -> DataFrame:
        """Write the Markdown report from the fact table and return the category breakdown."""
        breakdown = checkpoint(metrics.category_breakdown(self.fact.read()))
        rejected_counts = {
            "productos": self.rejected_products.read().count(),
            "ventas": self.rejected_sales.read().count(),
        }
        document = reports.render_warehouse_report(breakdown, rejected_counts, run_time)
        write_markdown(self.spark, self.report_path, document)
        return breakdown


def load_from_drops(spark: SparkSession, drop_dir: str, root: str) -> Warehouse:
    """Load a drop folder, reading ``productos*`` files as the catalog and the rest as sales.

    File modification times are used as ingest timestamps, so reloading the folder is idempotent.
    """
    drops = list_drops(spark, drop_dir)
    is_catalog = F.col("path").startswith(_CATALOG_PREFIX)

    def read_matching(condition: Column, columns: Sequence[str]) -> DataFrame:
        records = read_drops(spark, drop_dir, columns, drops.filter(condition))
        return records.withColumnsRenamed(
            {"record_no": "row_id", "mtime": "_ingest_ts"}
        )

    coalesced_cols = {
        name: F.coalesce(name, F.col("_extra")[alias])
        for name, alias in _CATALOG_SYNONYMS.items()
    }
    catalog = read_matching(is_catalog, products.CATALOG_RAW_COLUMNS).withColumns(
        coalesced_cols
    )
    warehouse = Warehouse(spark, root, arrival=("_ingest_ts", "_source_file", "row_id"))
    warehouse.load(catalog, read_matching(~is_catalog, SALE_RAW_COLUMNS))
    return warehouse
