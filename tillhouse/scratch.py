"""Helpers for sharing intermediate results between steps while tolerating executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently, skew_join_settings
from tillhouse.sources.filesystem import TemporaryFolder

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, removed when the application or its ``scratch_scope`` ends."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), label)
    _scoped_temp_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch folders created in the block, so streaming jobs do not accumulate them."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in created_folders:
            folder.remove()


class ScratchTable:
    """An append-only Parquet table in scratch storage. All parts must have the same schema."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_folder(spark, "table")
        self._parts: list[str] = []
        self._schema = None

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new part and return a DataFrame that reads that part."""
        path = f"{self._folder}/rows-{len(self._parts)}"
        with skew_join_settings(df.sparkSession):
            df.write.parquet(path)
        self._parts.append(path)
        self._schema = df.schema
        return self._spark.read.schema(self._schema).parquet(path)

    def read(self) -> DataFrame:
        """Read all parts written so far."""
        return self._spark.read.schema(self._schema).parquet(*self._parts)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    This enables column pruning and gives the optimizer accurate size statistics: it broadcasts the
    table if it is under the broadcast threshold and otherwise uses a skew-aware shuffle join.
    """
    return ScratchTable(df.sparkSession).add(df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df()`` and remove its intermediate scratch tables."""
    result_table = ScratchTable(spark)
    with scratch_scope():
        return result_table.add(build_df())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame | None:
    """Union any number of DataFrames, or return None if there are none.

    A single input stays lazy. Multiple inputs are materialized one by one to keep query plans small.
    """
    dfs = iter(dfs)
    head = list(islice(dfs, 2))
    if len(head) < 2:
        return head[0] if head else None
    table = ScratchTable(head[0].sparkSession)
    for df in chain(head, dfs):
        table.add(df)
    return table.read()


def with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Pin a scan's input splits for all later actions, without persisting any data.

    Spark would otherwise replan the splits for each action based on the available executors.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, preserving its partitioning."""
    get_scratch_root(df.sparkSession)
    with skew_join_settings(df.sparkSession):
        return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lost cache blocks are recomputed."""
    with skew_join_settings(df.sparkSession):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def fan_out(df: DataFrame, *sinks: Callable[[DataFrame], None]) -> None:
    """Cache ``df`` and pass it to all sinks concurrently."""
    with cached(df):
        # Populate the cache first, or each sink would recompute the rows on different executors.
        df.count()
        run_concurrently(df.sparkSession, *[partial(sink, df) for sink in sinks])
