"""Monthly customer cohort retention analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import zero_if_null, percentage
from tillhouse.sales.metrics import revenue
from tillhouse.sales.schema import AMOUNT_SUM_TYPE
from tillhouse.scratch import checkpoint


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue for each cohort and month.

    A customer's cohort is the month of their first purchase. Months without purchases are
    zero-filled through the month of the latest sale. Sales are pre-aggregated to one row per
    customer and month, so window partitions are bounded by the number of months and high-volume
    customers cannot skew the window or later stages.
    """
    cohort, month = F.col("cohorte"), F.col("mes")
    cohort_activity = checkpoint(
        sales.groupBy("id_cliente", month_start(F.col("fecha")).alias("mes"))
        .agg(revenue().alias("importe"))
        .withColumn("cohorte", F.min(month).over(Window.partitionBy("id_cliente")))
        .groupBy(cohort, month)
        .agg(F.count("*").alias("activos"), F.sum("importe").alias("importe"))
    )
    cohort_age_months = F.months_between(
        F.lit(cohort_activity.agg(F.max(month)).first()[0]), cohort
    ).cast("int")
    month_spine = (
        cohort_activity.filter(month == cohort)
        .select(cohort, F.col("activos").alias("clientes"))
        .withColumn("meses", F.explode(F.sequence(F.lit(0), cohort_age_months)))
        .withColumn("mes", F.add_months(cohort, "meses"))
    )
    active_customers = zero_if_null(F.col("activos"))
    return month_spine.join(cohort_activity, ["cohorte", "mes"], "left").select(
        cohort,
        month,
        "meses",
        "clientes",
        active_customers.alias("activos"),
        percentage(active_customers, F.col("clientes")).alias("retencion_pct"),
        zero_if_null(F.col("importe")).cast(AMOUNT_SUM_TYPE).alias("importe"),
    )
