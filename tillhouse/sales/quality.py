"""Data quality metrics: rejection reasons, layer reconciliation and anomaly detection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date, week_start
from tillhouse.functions.numbers import zero_if_null, percentage, ratio
from tillhouse.functions.parsing import parse_date
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.validation import passes, split_reasons
from tillhouse.sales.cleaning import ARRIVAL_ORDER
from tillhouse.sales.rules import RuleSet, parse_sales
from tillhouse.sales.schema import LINEAGE, MEASURES, SALE_RAW_COLUMNS, SALE_KEY, amount
from tillhouse.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Matches a shop's weekly file name, capturing the shop and a date within that week.
_WEEKLY_FILE_PATTERN = r"(?s)\Aventas_(.+)_(\d{4}-\d\d-\d\d)\.(?:csv|ndjson|jsonl)\z"


def reason_counts(rejected: DataFrame) -> DataFrame:
    """Count rows and files per rejection reason, ranked as ``pos``. Rows count once per reason."""
    rank_window = Window.orderBy(F.desc("filas"), "reason")
    return (
        rejected.select(
            F.explode(split_reasons(F.col("_reason"))).alias("reason"), "_source_file"
        )
        .groupBy("reason")
        .agg(
            F.count("*").alias("filas"),
            F.count_distinct("_source_file").alias("ficheros"),
        )
        .withColumn("pos", F.row_number().over(rank_window))
    )


def compare_rule_sets(raw: DataFrame, rule_sets: Mapping[str, RuleSet]) -> DataFrame:
    """Count rows per pass/fail combination of the named rule sets, parsing the input once."""
    pass_flags = [
        passes(rule_set.rules).alias(name) for name, rule_set in rule_sets.items()
    ]
    total_rows = F.sum("filas").over(Window.partitionBy())
    return (
        parse_sales(raw)
        .groupBy(*pass_flags)
        .agg(F.count("*").alias("filas"))
        .withColumn("pct", percentage(F.col("filas"), total_rows))
    )


def layer_counts(
    bronze: DataFrame, silver: DataFrame, quarantine: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count rows per layer. Bronze rows in neither silver nor quarantine count as superseded."""
    layers = {"bronce": bronze, "plata": silver, "cuarentena": quarantine}
    return _sum_layer_counts(
        [_mark_layer(df, by, name) for name, df in layers.items()], by
    )


def reconcile_loads(
    bronze: DataFrame, rule_set: RuleSet, by: Sequence[str]
) -> DataFrame:
    """Compute ``layer_counts`` directly from bronze, parsing once and materializing no layers.

    A single aggregation deduplicates valid rows to the latest version of each sale and counts
    the rejected rows in each group.
    """
    is_valid = F.col("is_valid")
    group_key = F.struct(*by)
    sale_key = [F.when(is_valid, F.col("sale")[name]).alias(name) for name in SALE_KEY]
    outcome_counts = (
        rule_set.check(bronze)
        .groupBy(*sale_key, F.when(~is_valid, group_key).alias("rejected_in"))
        .agg(
            F.max_by(group_key, F.struct(*ARRIVAL_ORDER)).alias("group"),
            F.max(is_valid).cast("bigint").alias("plata"),
            F.count_if(~is_valid).alias("cuarentena"),
        )
        .select("group.*", "plata", "cuarentena")
    )
    return _sum_layer_counts([_mark_layer(bronze, by, "bronce"), outcome_counts], by)


def _mark_layer(df: DataFrame, by: Sequence[str], layer: str) -> DataFrame:
    return df.select(*by, F.lit(1).alias(layer))


def _sum_layer_counts(
    partial_counts: Sequence[DataFrame], by: Sequence[str]
) -> DataFrame:
    counts = [
        zero_if_null(F.sum(name)).alias(name)
        for name in ("bronce", "plata", "cuarentena")
    ]
    superseded = F.col("bronce") - F.col("plata") - F.col("cuarentena")
    return (
        union_by_name(partial_counts)
        .groupBy(*by)
        .agg(*counts)
        .withColumn("superadas", superseded)
    )


def quarantine_rate(validated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute total rows, rejected rows and the rejection percentage per group."""
    return (
        validated.groupBy(*by)
        .agg(
            F.count("*").alias("filas"),
            F.count_if(~F.col("is_valid")).alias("cuarentena"),
        )
        .withColumn("pct", percentage(F.col("cuarentena"), F.col("filas")))
    )


def quarantine_rate_by_load_day(validated: DataFrame) -> DataFrame:
    """Compute the daily and cumulative quarantine rates by UTC ingestion date."""
    cumulative_window = Window.orderBy("dia")
    cumulative_pct = percentage(
        F.sum("cuarentena").over(cumulative_window),
        F.sum("filas").over(cumulative_window),
    )
    with_load_date = validated.withColumn("dia", utc_date(F.col("_ingest_ts")))
    return quarantine_rate(with_load_date, ["dia"]).withColumn(
        "pct_acumulado", cumulative_pct
    )


def find_duplicate_loads(bronze: DataFrame) -> DataFrame:
    """Find loads with exactly the same rows as an earlier load, and identify the original.

    File names and row order are ignored. Loads are compared by row count and the sum of their
    64-bit row hashes, which is aggregated map-side without shuffling individual rows.
    """
    hash_inputs = [
        expr
        for name in SALE_RAW_COLUMNS
        for expr in (F.col(name), F.col(name).isNull())
    ]
    fingerprint = F.struct(
        F.count("*").alias("filas"),
        F.sum(F.xxhash64(*hash_inputs).cast("decimal(20,0)")),
    )
    loads = materialize(
        bronze.groupBy("_source_file", "_batch_id").agg(
            F.min("_ingest_ts").alias("_ingest_ts"), fingerprint.alias("content")
        )
    )
    load_key = F.struct(*LINEAGE)
    originals = loads.groupBy("content").agg(
        F.min(load_key).alias("first"), F.count("*").alias("n")
    )
    return (
        loads.join(materialize(originals.filter("n > 1")), "content")
        .filter(load_key != F.col("first"))
        .select(
            "_source_file",
            "_batch_id",
            "_ingest_ts",
            "content.filas",
            F.col("first._source_file").alias("first_file"),
            F.col("first._batch_id").alias("first_batch_id"),
        )
    )


def arrival_delays(silver: DataFrame) -> DataFrame:
    """Aggregate sales and revenue by days between the sale and ingestion of its latest version.

    ``pct_acumulado`` is the share of sales whose latest version arrived within that many days,
    which indicates the lookback window needed for a date-based incremental load.
    """
    delay = F.datediff(utc_date(F.col("_ingest_ts")), "fecha").alias("dias_retraso")
    line_count = F.sum("lineas")
    cumulative_pct = percentage(
        line_count.over(Window.orderBy("dias_retraso")),
        line_count.over(Window.orderBy()),
    )
    return (
        silver.groupBy(delay)
        .agg(F.count("*").alias("lineas"), F.sum(amount()).alias("importe"))
        .withColumn("pct_acumulado", cumulative_pct)
    )


def daily_volume_check(silver: DataFrame, plan: DataFrame) -> DataFrame:
    """Compare daily line counts with the shops' plans. Duplicate plan rows count once."""
    actual = silver.groupBy("fecha").agg(F.count("*").alias("lineas"))
    planned = (
        plan.distinct()
        .groupBy("fecha")
        .agg(F.sum("lineas_esperadas").alias("esperadas"))
    )
    line_count = zero_if_null(F.col("lineas"))
    expected_count = F.col("esperadas")
    status = (
        F.when(expected_count.isNull(), "unplanned")
        .when((expected_count > 0) & (line_count == 0), "missing")
        .otherwise("compared")
    )
    return actual.join(planned, "fecha", "full_outer").select(
        "fecha",
        line_count.alias("lineas"),
        "esperadas",
        (line_count - expected_count).alias("diferencia"),
        ratio(line_count, expected_count).alias("ratio"),
        status.alias("status"),
    )


def weekly_deliveries(bronze: DataFrame, plan: DataFrame) -> DataFrame:
    """Return planned lines, ingested rows and a delivery ``status`` per shop and week.

    A week is ``delivered``, ``missing`` if lines were planned but none arrived, or ``not_due``.
    Shop and week are parsed from the file name; non-matching files share one row with both null.
    Duplicate plan rows count once. File names are parsed once per load, not once per line.
    """
    shop, file_date = (
        F.regexp_extract("_source_file", _WEEKLY_FILE_PATTERN, group)
        for group in (1, 2)
    )
    loads = (
        bronze.groupBy("_source_file", "_batch_id")
        .agg(F.count("*").alias("filas"), F.min("_ingest_ts").alias("_ingest_ts"))
        .withColumn("fecha", parse_date(file_date))
        .withColumn("tienda", F.when(F.col("fecha").isNotNull(), shop))
    )
    status = F.when(F.col("filas") > 0, "delivered").when(
        F.col("esperadas") > 0, "missing"
    )
    return (
        union_by_name([loads, plan.distinct()])
        .groupBy("tienda", week_start(F.col("fecha")).alias("semana"))
        .agg(
            F.sum("lineas_esperadas").alias("esperadas"),
            zero_if_null(F.sum("filas")).alias("filas"),
            F.count("filas").alias("cargas"),
            F.min("_ingest_ts").alias("primera_carga"),
        )
        .withColumn("status", status.otherwise("not_due"))
    )


def profile_measures(sales: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, range and exact quartiles of units, price and amount."""
    measure_cols = [*MEASURES, "importe"]
    measures = sales.select(*MEASURES, amount().alias("importe"))

    def summarize(name: str):
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("measure"),
            F.count("*").alias("row_count"),
            F.count(value).alias("filled"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summaries = measures.agg(
        F.array(*map(summarize, measure_cols)).alias("all")
    ).select(F.inline("all"))
    unpivoted = measures.unpivot([], measure_cols, "measure", "value")
    quartiles = exact_quantiles(unpivoted, ["measure"], "value", QUARTILES)
    return summaries.join(quartiles, "measure", "left").select(
        *summaries.drop("max_value").columns,
        *[F.col(name).cast("double") for name in QUARTILES],
        "max_value",
    )


def find_price_outliers(sales: DataFrame, factor: int = 5) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their product's exact median."""
    medians = exact_quantiles(
        sales, ["id_producto"], "precio_unitario", {"mediana": 0.5}
    )
    price = F.col("precio_unitario")
    median = F.col("mediana")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        sales.join(materialize(medians.filter(median > 0)), "id_producto")
        .select(*SALE_KEY, price, median.cast("double"), direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )
