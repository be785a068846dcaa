"""Report queries. Each writes a Markdown document and returns its metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.columns import repartition_if_small
from tillhouse.plans.bronze_etl import run_bronze_etl
from tillhouse.plans.staged import StagedChain
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.inputs import (
    LIMITS,
    RUN_TIME,
    lake_for_raw_sales,
    output_folder,
    raw_catalog,
    raw_sales,
    stored_sales,
    strict_validated_sales,
)
from tillhouse.sales import reports
from tillhouse.sales.advice import build_recommendations
from tillhouse.sales.rules import mask_rules, strict_rules
from tillhouse.sales.trends import compute_weekly_changes
from tillhouse.scratch import checkpoint
from tillhouse.sources.exports import write_markdown


def sales_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the main report: KPIs, top products, latest days, row counts and rejection reasons."""
    lake = lake_for_raw_sales(spark, data_dir, output)
    bronze = raw_sales(spark, data_dir)
    lake.load(repartition_if_small(bronze), strict_rules(LIMITS))
    return lake.write_report(RUN_TIME, bronze)


def sales_etl_mask_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load bronze with pass/fail validation, then report on every product and day."""
    lake = lake_for_raw_sales(spark, data_dir, output)
    bronze = raw_sales(spark, data_dir)
    return run_bronze_etl(lake, bronze, mask_rules(LIMITS), RUN_TIME, full_report=True)


def overview_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an overview of stored sales: distinct counts, top five products and daily totals."""
    chain = StagedChain(spark, output_folder(spark, output))
    return chain.write_overview(RUN_TIME, stored_sales(spark, data_dir))


def warehouse_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse, then report its sales in total, by category, by day and by both."""
    warehouse = Warehouse(spark, output_folder(spark, output))
    warehouse.load(raw_catalog(spark, data_dir), raw_sales(spark, data_dir))
    return warehouse.write_report(RUN_TIME)


def weekly_executive_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each week-over-week revenue change and the product that contributed most to it."""
    weekly_changes = checkpoint(compute_weekly_changes(stored_sales(spark, data_dir)))
    document = reports.render_weekly_report(weekly_changes, RUN_TIME)
    write_markdown(spark, f"{output_folder(spark, output)}/semana.md", document)
    return weekly_changes


def report_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ranked recommendations for restocking, price reviews and source data fixes."""
    recommendations = build_recommendations(
        stored_sales(spark, data_dir), strict_validated_sales(spark, data_dir)
    )
    recommendations = checkpoint(recommendations)
    document = reports.render_advice_report(recommendations)
    write_markdown(spark, f"{output_folder(spark, output)}/conclusiones.md", document)
    return recommendations
