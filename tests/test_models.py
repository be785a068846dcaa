"""Validate approximate aggregates and models against exact values and holdout data."""

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, rows, run_sql
from tests.samples import (
    SALES_DATASETS,
    timestamp_at,
    make_edge_case_sales,
    bronze,
    make_sale,
    stored,
    write_datasets,
)
from tillhouse.queries import analytics, reports
from tillhouse.queries.inputs import stored_sales
from tillhouse.sales import models, rules
from tillhouse.sales.advice import build_recommendations


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    datasets = make_edge_case_sales() if request.param == "awkward" else {}
    return write_datasets(
        tmp_path_factory.mktemp(request.param), SALES_DATASETS, datasets
    )


def date_string(day_offset: int) -> str:
    return str(date(2025, 1, 1) + timedelta(days=day_offset))


def test_approx_distinct_customers_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    sql = """
        SELECT date_trunc('month', fecha)::DATE AS mes, id_producto,
               count(*), count(DISTINCT id_cliente)
        FROM stored_ventas GROUP BY CUBE (mes, id_producto)"""
    exact = rows(run_sql(sql, data_dir))
    estimated = rows(analytics.approx_distinct_customers(spark, data_dir).drop("nivel"))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(a[3] - b[3]) <= max(0.05 * b[3], 2) for a, b in zip(estimated, exact)
    )


def test_approx_quartiles_within_one_percent_rank_error(spark, data_dir):
    sql = """
        SELECT id_producto, list(amount ORDER BY amount)
        FROM (SELECT *, (unidades::DECIMAL(20, 3) * precio_unitario)::DOUBLE AS amount
              FROM stored_ventas)
        WHERE amount IS NOT NULL GROUP BY id_producto"""
    amounts = dict(rows(run_sql(sql, data_dir)))
    estimated = rows(analytics.approx_product_quartiles(spark, data_dir))
    assert [row[0] for row in estimated] == list(amounts)
    for product, n, min_amount, *quartiles, max_amount in estimated:
        values = amounts[product]
        assert (n, min_amount, max_amount) == pytest.approx(
            (len(values), values[0], values[-1])
        )
        for q, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = min(math.ceil((q + 0.01) * n) + 1, n)
            assert (
                values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
            )


def test_expected_volume_matches_least_squares_fit(spark):
    counts = {
        n: 1 + n // 9 + n * n % 4 for n in range(70) if n % 7 != 2 and n not in (10, 50)
    }
    sales = [
        make_sale(date_string(n), f"C{i}", 1)
        for n, count in counts.items()
        for i in range(count)
    ]
    train_days = [n for n in counts if n < 42]

    def build_features(n: int) -> list[float]:
        return [n, *(n % 7 == weekday for weekday in range(7))]

    coefs, *_ = np.linalg.lstsq(
        np.array([*map(build_features, train_days)]), [counts[n] for n in train_days]
    )
    expected = [
        (
            date_string(n),
            counts.get(n, 0),
            None if n % 7 == 2 else float(coefs @ build_features(n)),
        )
        for n in range(42, 70)
    ]
    result = models.expected_volume(stored(spark, *sales))
    assert_rows(result.withColumn("fecha", F.col("fecha").cast("string")), expected)


def test_trend_of_constant_and_one_day_series(spark):
    constant_df = stored(
        spark, *[make_sale(date_string(n), "C1", 1, price="0.1") for n in range(7)]
    )
    assert_rows(models.product_revenue_trend(constant_df), [("P001", 0.1, 0.0, None)])
    assert_rows(
        models.product_revenue_trend(constant_df.limit(1)), [("P001", 0.1, None, None)]
    )


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    forecast = analytics.product_demand_forecast(spark, sample_dir).drop("id_producto")
    actual, baseline, predicted = np.array(rows(forecast), dtype=float).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.abs(predicted - actual).sum() < np.abs(baseline - actual).sum()


def test_forecast_has_no_holdout_leakage(spark, data_dir):
    sales = stored_sales(spark, data_dir)
    is_holdout = (
        F.datediff(sales.agg(F.max("fecha")).scalar(), "fecha") < models.HORIZON_DAYS
    )
    altered = sales.withColumn(
        "unidades", F.when(is_holdout, 77).otherwise(F.col("unidades"))
    )
    original_forecast, altered_forecast = (
        models.demand_forecast(df).drop("unidades_reales") for df in (sales, altered)
    )
    assert_rows(original_forecast, rows(altered_forecast))


def test_segments_are_compact_ordered_and_deterministic(spark, sample_dir):
    segments = analytics.customer_segments(spark, sample_dir)
    customers = pd.DataFrame(rows(segments), columns=segments.columns).astype(
        {"importe": float}
    )
    features = np.c_[
        customers.recencia,
        np.log1p(customers.lineas),
        np.log1p(customers.importe.clip(0)),
    ]
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [points[customers.segment == n].mean(axis=0) for n in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert customers.groupby("segment").importe.mean().is_monotonic_increasing
    assert ((points - centroids[customers.segment]) ** 2).sum() <= (points**2).sum() / 2
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.99
    repartitioned = stored_sales(spark, sample_dir).repartition(5)
    assert_rows(models.customer_segments(repartitioned), rows(segments))


def test_every_customer_has_segment_and_rfm_metrics(spark, data_dir):
    sql = """
        SELECT id_cliente, max(max(fecha)) OVER () - max(fecha), count(*),
               coalesce(sum(unidades::DECIMAL(20, 3) * precio_unitario), 0)
        FROM stored_ventas GROUP BY id_cliente"""
    segments = analytics.customer_segments(spark, data_dir)
    assigned = segments.where("segment BETWEEN 0 AND 3").drop("segment")
    assert_rows(assigned, rows(run_sql(sql, data_dir)))


def test_recommendations_detect_injected_patterns(spark):
    def make_sale_row(
        day_offset: int, customer: int, product: str, price: int
    ) -> tuple:
        sale_date = date.fromisoformat(date_string(day_offset))
        return (
            sale_date,
            f"C{customer}",
            product,
            Decimal(1),
            Decimal(price),
            timestamp_at(0),
        )

    sales = [make_sale_row(n, 0, "steady", 10) for n in range(56)] + [
        make_sale_row(0, 1, "steady", 100)
    ]
    sales += [make_sale_row(50, n, "rising", 1) for n in range(20)] + [
        make_sale_row(0, 0, "dear", 900)
    ]
    valid_rows = [{"_source_file": f"{n % 10}.csv"} for n in range(100)]
    invalid_rows = [{"_source_file": "bad.csv", "unidades": "0"}] * 10
    validated_df = rules.strict_rules().check(bronze(spark, *valid_rows, *invalid_rows))
    assert_rows(
        build_recommendations(stored(spark, *sales), validated_df).select(
            "topic", "pos", "subject"
        ),
        [
            ("lider", 1, "dear"),
            ("lider", 2, "steady"),
            ("lider", 3, "rising"),
            ("demanda_al_alza", 1, "rising"),
            ("precio_anomalo", 1, "steady"),
            ("sobre_tope", 1, "dear"),
            ("motivo", 1, rules.UNITS_ZERO),
            ("fichero", 1, "bad.csv"),
        ],
    )


def test_recommendation_text_contains_subject_and_no_nulls(spark, data_dir):
    for row in reports.report_recommendations(spark, data_dir).collect():
        assert row.subject in row.advice and "null" not in row.advice
