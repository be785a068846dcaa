import os
from pathlib import Path

import pytest

from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the medium-sized sample of the input datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def unmounted(spark, tmp_path_factory):
    """Return a function that maps a temp directory to a ViewFS URI that only Hadoop can resolve."""
    base_dir = tmp_path_factory.getbasetemp()
    mount_key = "fs.viewfs.mounttable.lake.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, base_dir.as_uri())
    return lambda path: f"viewfs://lake/data/{Path(path).relative_to(base_dir)}"


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary output path for a job."""
    return str(tmp_path / "out")


@pytest.fixture
def settings_for_test(spark):
    """Yield a function that overrides Spark session config, restoring it on teardown."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
