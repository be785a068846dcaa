"""KPIs, rankings, trends, estimates and models."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.inputs import raw_catalog, stored_sales, strict_silver
from tillhouse.sales import cohorts, metrics, models, products, sketches, trends
from tillhouse.scratch import materialize, get_scratch_root
from tillhouse.sources.catalog import Database, derive_database_name
from tillhouse.sources.datasets import dataset_path


def top_products_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue, using valid, deduplicated sales up to the price cap."""
    capped = metrics.filter_by_price_cap(
        strict_silver(spark, data_dir, "nombre_producto")
    )
    top_products = metrics.top_products(capped, by=["id_producto", "nombre_producto"])
    return top_products.select(
        "pos", "id_producto", "nombre_producto", "importe", "pct"
    )


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for stored sales as a single row."""
    return metrics.kpis(stored_sales(spark, data_dir)).drop("con_importe")


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with their units and share of the total."""
    return metrics.product_ranking(stored_sales(spark, data_dir))


def daily_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, line count and customer count from a SQL view over stored sales."""
    return _query_view(spark, data_dir, "ventas_diarias", metrics.DAILY_SALES_VIEW)


def daily_product_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, units and average ticket per product from a view over stored sales."""
    return _query_view(
        spark, data_dir, "ventas_diarias_producto", metrics.DAILY_PRODUCT_VIEW
    )


def _query_view(
    spark: SparkSession, data_dir: str, name: str, select: str
) -> DataFrame:
    path = dataset_path(data_dir, "stored_ventas")
    database = Database.create(
        spark, f"{get_scratch_root(spark)}/views", derive_database_name(path)
    )
    database.add_location(
        "stored_ventas", path, stored_sales(spark, data_dir).schema.toDDL()
    )
    database.add_view(name, select, "stored_ventas")
    return database.read(name)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, units, average ticket, and line, customer and product counts."""
    return metrics.monthly_summary(stored_sales(spark, data_dir))


def customer_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average sale, totals, and first and last purchase dates."""
    return metrics.customer_average(stored_sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts by month of first purchase."""
    return cohorts.cohort_retention(stored_sales(spark, data_dir))


def product_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's weekly revenue and week-over-week change, including empty weeks."""
    return trends.compute_product_week_over_week(stored_sales(spark, data_dir))


def daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with peaks and troughs flagged."""
    return trends.compute_daily_peaks(stored_sales(spark, data_dir))


def category_monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per category and month, for restocking."""
    dimension = products.build_dimension(
        products.validate_catalog(raw_catalog(spark, data_dir))
    )
    return metrics.top_products_by_category_month(
        stored_sales(spark, data_dir), dimension
    )


def list_price_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly discount against the list price as of the sale date."""
    catalog = products.validate_catalog(raw_catalog(spark, data_dir))
    return products.list_price_discounts(stored_sales(spark, data_dir), catalog)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per month and product, including totals."""
    customer_sketches = materialize(
        sketches.build_customer_sketches(stored_sales(spark, data_dir))
    )
    return sketches.estimate_distinct_customers(customer_sketches)


def approx_product_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each product's line amounts with approximate quartiles."""
    return sketches.compute_product_quartiles(stored_sales(spark, data_dir))


def expected_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last four weeks' daily line counts with predictions from trend and weekday."""
    return models.expected_volume(stored_sales(spark, data_dir))


def product_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear revenue trend per product to identify growth or decline."""
    return models.product_revenue_trend(stored_sales(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual demand for the last four weeks."""
    return models.demand_forecast(stored_sales(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four segments by recency, frequency and monetary value (RFM)."""
    return models.customer_segments(stored_sales(spark, data_dir))
