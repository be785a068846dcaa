"""Streaming jobs for the web shop's sale events.

Events may be duplicated or arrive arbitrarily late. Each sink keeps the latest version per key,
so writes are idempotent under redelivery and micro-batch retries.
A micro-batch rewrites only the partitions that contain changed rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_date
from tillhouse.functions.numbers import percentage
from tillhouse.functions.parsing import PRICE_TYPE
from tillhouse.operators.validation import split_valid
from tillhouse.plans.maintenance import make_upsert_merge, refresh_gold_days
from tillhouse.sales import products, tables
from tillhouse.sales.cleaning import deduplicate_sales, valid_sales
from tillhouse.sales.rules import RuleSet
from tillhouse.sales.schema import SALE_RAW_COLUMNS
from tillhouse.scratch import fan_out
from tillhouse.sources.drops import with_json_fields
from tillhouse.sources.table import Table
from tillhouse.streaming.runner import Schedule, read_parquet_stream

EVENT_DDL = "event_id bigint, _ingest_ts timestamp, payload string"

# For each sale, keep the most recently ingested event, breaking ties by highest event ID.
EVENT_ORDER = ("_ingest_ts", "event_id")


class EventLake:
    """The output tables of the event jobs, stored under one root directory."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: tables.Grain = tables.Grain.MONTH,
        buckets: int = 1,
    ):
        self.spark = spark
        partition_options = {"grain": grain, "buckets": buckets}
        sale_ddl = f"{tables.AMOUNT_DDL}, event_id bigint"
        product_ddl = f"categoria string, precio_lista {PRICE_TYPE}"
        self.events = Table(spark, f"{root}/events", EVENT_DDL)
        self.silver = tables.sales_table(
            spark, f"{root}/web_ventas", sale_ddl, **partition_options
        )
        self.fact = tables.sales_table(
            spark, f"{root}/web_fact", sale_ddl, product_ddl, **partition_options
        )
        self.gold = tables.daily_gold_table(spark, f"{root}/web_ventas_diarias")
        self.dead_letters = tables.log_table(
            spark,
            f"{root}/dead_letters",
            f"{EVENT_DDL}, _reason string",
            time="_ingest_ts",
        )
        self.rates = Table(
            spark,
            f"{root}/quarantine_rate",
            "dia date, entregas bigint, eventos bigint, cuarentena bigint, pct double",
        )


def read_events(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from a Parquet directory. The jobs accept any stream with this schema."""
    return read_parquet_stream(spark, source_dir, EVENT_DDL, files_per_batch)


def parse_payloads(events_df: DataFrame) -> DataFrame:
    """Extract sale fields as strings, setting ``corrupt`` unless the payload is one JSON object."""
    fields = F.col("fields")
    parsed_columns = {name: fields[name] for name in SALE_RAW_COLUMNS} | {
        "corrupt": fields.isNull()
    }
    return (
        with_json_fields(events_df, "payload")
        .withColumns(parsed_columns)
        .drop("fields")
    )


def deduplicate_events(
    events_df: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Deduplicate events by ``event_id``.

    By default, IDs stay in state indefinitely. A ``watermark_delay`` such as ``"7 days"`` bounds
    the state, at the cost of dropping events that arrive later than that.
    """
    if watermark_delay is None:
        return events_df.dropDuplicates(["event_id"])
    return events_df.withWatermark(
        "_ingest_ts", watermark_delay
    ).dropDuplicatesWithinWatermark(["event_id"])


def store_unique_events(
    events_df: DataFrame,
    lake: EventLake,
    schedule: Schedule,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Append each event to ``lake.events`` exactly once."""
    writer = deduplicate_events(events_df, watermark_delay).writeStream.format(
        "parquet"
    )
    return schedule.start(lake.spark, writer.option("path", lake.events.path))


def route_dead_letters(
    events_df: DataFrame, lake: EventLake, rules: RuleSet, schedule: Schedule
) -> StreamingQuery:
    """Write only the dead-letter table, for streams whose valid events are loaded elsewhere."""
    return _validate_and_route(
        events_df, lake, rules.check, schedule, lambda validated_df: None
    )


def upsert_silver(
    events_df: DataFrame,
    lake: EventLake,
    rules: RuleSet,
    schedule: Schedule,
    with_gold: bool = False,
) -> StreamingQuery:
    """Upsert each sale's latest valid version into silver, optionally refreshing daily totals.

    Gold is recomputed for the days affected by each micro-batch. Applying deltas instead would
    double-count a batch that is retried after a failure.
    """

    def upsert_batch(validated_df: DataFrame) -> None:
        lake.silver.merge_changes(
            deduplicate_sales(validated_df, EVENT_ORDER), make_upsert_merge(EVENT_ORDER)
        )
        if with_gold:
            refresh_gold_days(lake.gold, lake.silver, valid_sales(validated_df))

    return _validate_and_route(events_df, lake, rules.check, schedule, upsert_batch)


def load_fact(
    events_df: DataFrame, lake: EventLake, product_dim_df: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Upsert events into the fact table, routing unknown products to the dead-letter table."""

    def upsert_batch(validated_df: DataFrame) -> None:
        fact_df = products.build_fact(validated_df, product_dim_df, EVENT_ORDER)
        lake.fact.merge_changes(fact_df, make_upsert_merge(EVENT_ORDER))

    return _validate_and_route(
        events_df,
        lake,
        lambda raw_df: products.validate_sales(raw_df, product_dim_df),
        schedule,
        upsert_batch,
    )


def monitor_quarantine_rate(
    events_df: DataFrame, lake: EventLake, rules: RuleSet, schedule: Schedule
) -> StreamingQuery:
    """Track counts of deliveries, distinct events and rejected events per UTC ingestion date."""
    ingest_date = utc_date(F.col("_ingest_ts")).alias("dia")
    validated_df = rules.check(parse_payloads(events_df)).select(
        "event_id", ingest_date, "is_valid"
    )
    unique_events_df = deduplicate_events(validated_df).drop("event_id")
    deliveries_df = events_df.select(
        ingest_date, F.lit(None).cast("boolean").alias("is_valid")
    )
    is_valid = F.col("is_valid")
    rates_df = (
        unique_events_df.union(deliveries_df)
        .groupBy("dia")
        .agg(
            F.count_if(is_valid.isNull()).alias("entregas"),
            F.count(is_valid).alias("eventos"),
            F.count_if(~is_valid).alias("cuarentena"),
        )
        .withColumn("pct", percentage(F.col("cuarentena"), F.col("eventos")))
    )
    return schedule.for_each_batch(rates_df, lake.rates.replace, "complete")


def _validate_and_route(
    events_df: DataFrame,
    lake: EventLake,
    validate: Callable[[DataFrame], DataFrame],
    schedule: Schedule,
    write_batch: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Validate each micro-batch once, write dead letters and pass all rows to ``write_batch``."""

    def write_dead_letters(batch_df: DataFrame) -> None:
        rejected_df = (
            split_valid(batch_df).rejected.drop("sale").dropDuplicates(["event_id"])
        )
        lake.dead_letters.append_new(rejected_df, ["event_id"])

    def write_sales(batch_df: DataFrame) -> None:
        write_batch(batch_df.select("sale", "is_valid", *EVENT_ORDER))

    def process_batch(batch_df: DataFrame) -> None:
        fan_out(batch_df, write_dead_letters, write_sales)

    validated_df = validate(parse_payloads(events_df)).select(
        *events_df.columns, "sale", "is_valid", "_reason"
    )
    return schedule.for_each_batch(
        validated_df, process_batch, appends_to=[lake.dead_letters]
    )
