"""Helpers for SparkSession creation, scoped configuration and concurrent execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **_SKEW_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_PATHS_PER_TASK = 200
_OPEN_FILES_PER_TASK = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect only performance."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values that the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_session_with_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with ``settings`` as defaults, for work that outlives a ``with`` block."""
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for key, value in {**settings, **spark.conf.getAll}.items():
        if inherited_settings.get(key) != value:
            # A second getOrCreate can leave application-level settings that sessions cannot modify.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def skew_join_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Force skew join optimization, even if it adds a shuffle for the next operator."""
    return default_settings(spark, _SKEW_SETTINGS)


def get_listing_settings(
    spark: SparkSession, path_count: int, mounted: bool
) -> dict[str, str]:
    """Return file listing settings for ``path_count`` paths, batching multiple paths per task.

    A ``mounted`` file system is listed on the driver, which is cheaper than fetching task results.
    """
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    parallelism = max(
        spark.sparkContext.defaultParallelism, path_count // _PATHS_PER_TASK
    )
    driver_listing_settings = (
        {f"{prefix}.threshold": str(path_count)} if mounted else {}
    )
    return {f"{prefix}.parallelism": str(parallelism), **driver_listing_settings}


def file_io_settings(
    spark: SparkSession, path_count: int = 0, mounted: bool = False
) -> AbstractContextManager[None]:
    """Tune Spark for steps that read or write many files, each with a fixed overhead.

    File listing uses ``get_listing_settings``, and partitioned writes use all cores even with few
    rows. A task that writes to only a few partitions keeps a writer open for each, which avoids
    buffering and sorting its rows.
    """
    settings = {
        **get_listing_settings(spark, path_count, mounted),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES_PER_TASK),
    }
    return default_settings(spark, settings | _SKEW_SETTINGS)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores.

    Results are returned in input order. If a step fails, its error is raised once all have finished.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with file_io_settings(spark), ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(step)) for step in steps
        ]
        return [future.result() for future in futures]
