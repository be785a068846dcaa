"""Compare sales queries with their reference SQL, if any, on sample, edge-case and empty inputs."""

import pytest

from tests.compare import assert_declared_columns, assert_matches_sql
from tests.samples import SALES_DATASETS, make_edge_case_sales, write_datasets
from tillhouse.queries import (
    analytics,
    analytics_sql,
    cleaning,
    cleaning_sql,
    loads,
    loads_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)

MODULES = {
    analytics: analytics_sql,
    cleaning: cleaning_sql,
    loads: loads_sql,
    quality: quality_sql,
    reports: reports_sql,
}
QUERIES = [
    pytest.param(getattr(module, name.lower()), sql, id=name.lower())
    for module, sql_module in MODULES.items()
    for name, sql in vars(sql_module).items()
    if name.isupper() and hasattr(module, name.lower())
]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    datasets = make_edge_case_sales() if request.param == "awkward" else {}
    return write_datasets(
        tmp_path_factory.mktemp(request.param), SALES_DATASETS, datasets
    )


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    result = query(spark, data_dir)
    assert_declared_columns(result, query.__name__)
    assert_matches_sql(result, sql, data_dir)


@pytest.mark.parametrize(
    "query",
    [
        analytics.approx_distinct_customers,
        analytics.approx_product_quartiles,
        analytics.product_demand_forecast,
        analytics.customer_segments,
    ],
)
def test_query_without_reference_sql_returns_declared_columns(spark, tmp_path, query):
    empty_data_dir = write_datasets(tmp_path, SALES_DATASETS, {})
    assert_declared_columns(query(spark, empty_data_dir), query.__name__)
