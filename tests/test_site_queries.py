"""Compare every site query with the brute-force model on sample, edge-case and empty inputs."""

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_declared_columns, assert_rows, rows
from tests.samples import write_datasets
from tests.site_model import SiteModel
from tests.site_samples import SITE_DATASETS, make_edge_case_site
from tillhouse.queries import site


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    datasets = make_edge_case_site() if request.param == "awkward" else {}
    return write_datasets(
        tmp_path_factory.mktemp(request.param), SITE_DATASETS, datasets
    )


@pytest.fixture(scope="module")
def model(data_dir) -> SiteModel:
    return SiteModel(
        *(rows(pq.read_table(f"{data_dir}/{name}.parquet")) for name in SITE_DATASETS)
    )


@pytest.mark.parametrize(
    "name", [name for name in vars(SiteModel) if name.startswith("site_")]
)
def test_query_matches_reference_model(spark, data_dir, model, name):
    result = getattr(site, name)(spark, data_dir)
    assert_declared_columns(result, name)
    assert_rows(result, getattr(model, name)())
