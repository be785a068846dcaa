"""A file-based table with a declared schema, usually partitioned by date.

Updates use Spark's dynamic partition overwrite, so their cost scales with the affected partitions
rather than the table size. Nothing is committed until every task has succeeded. The commit
replaces partitions one at a time, so a table does not support concurrent writers.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from secrets import randbelow
from statistics import fmean
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.merge import (
    FEW_UPDATES,
    MergeFunction,
    find_changed_keys,
    merge_small_batch,
)
from tillhouse.scratch import cached, materialize, scratch_scope
from tillhouse.session import file_io_settings
from tillhouse.sources.filesystem import FileEntry, Folder

# Spark's names for a null partition value and for the staging directory of a pending overwrite.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGING_PREFIX = ".spark-staging-"

_REVISION_FILE = "_REVISION"
_BUCKET_PREFIX = "bucket_of_"

# Above this many existing bytes per update row, a merge leaves most existing rows unchanged.
_SPARSE_UPDATE_BYTES = 100

_SMALL_FILE_BYTES = 4 * 1024 * 1024

Transform = Callable[[DataFrame], DataFrame]


class _BatchStats(NamedTuple):
    """A batch's row count, partition directories and time range in microseconds."""

    rows: int
    folders: list[str]
    first: int | None
    last: int | None


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. Reads return no rows until the first write.

    ``ddl`` declares every column. ``partitions`` maps each partition column (numeric or date) to
    the expression that derives it. For tables merged on a ``key``, that expression must depend
    only on the key. For append-only tables, ``time`` may name a timestamp column that is equal
    across duplicates of a row, which lets deduplication skip files outside a batch's time range.
    """

    spark: SparkSession
    path: str
    ddl: str
    partitions: Mapping[str, Column] = field(default_factory=dict)
    key: Sequence[str] = ()
    time: str | None = None
    format: str = "parquet"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def exists(self) -> bool:
        return self.folder.exists()

    def revision(self) -> str:
        """Return a token that changes on every write, including interrupted ones."""
        return "".join(self.folder.read_lines(_REVISION_FILE))

    def read(self) -> DataFrame:
        """Read the table's current contents. Call again after a write."""
        return self._load(self.path, [""] if self.exists() else [])

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read only the existing rows in the partitions and time range covered by ``df``."""
        return self._read_near(self._located(df)) if self.exists() else self.read()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, writing all new rows before deleting any old ones."""
        if not self.exists():
            self.append(df)
        elif self.partitions and get_partition_columns(self.folder) == list(
            self.partitions
        ):
            self._finish_interrupted_swap()
            self._overwrite(self._files_by_folder(), df)
        else:
            # Spark only stages dynamic partition overwrites, so materialize the data first.
            with scratch_scope():
                staged_df = materialize(self._located(df).select(*self.schema.names))
                self._write(staged_df, "overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates."""
        # With the default attempt ID, the commit would include leftover output from a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(randbelow(2**31 - 1) + 1)
        }
        self._write(self._located(df), "append", **attempt_options)

    def append_new(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        batches: DataFrame | None = None,
    ) -> None:
        """Append idempotently, skipping rows that are already in the table.

        The first of ``key_columns`` identifies a row's batch. Only existing rows in the same
        batches and partitions are compared; these come from ``batches`` if given, else ``df``.
        """
        if not self.exists():
            self.append(df)
            return
        self._finish_interrupted_swap()
        batch_col = key_columns[0]
        time_cols = [self.time] if self.time else []
        batch_df = self._located(df if batches is None else batches)
        with cached(
            batch_df.select(batch_col, *time_cols, *self.partitions).distinct()
        ) as scope_df:
            candidates_df = self._read_near(scope_df).select(*key_columns)
            # Force a sort-merge join: keys compress so well that Spark would broadcast millions.
            existing_df = candidates_df.join(
                scope_df.select(batch_col), batch_col, "left_semi"
            ).hint("merge")
            self.append(
                df
                if existing_df.isEmpty()
                else df.join(existing_df, [*key_columns], "left_anti")
            )

    def merge(self, updates_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        updates_df = self._located(updates_df)
        if not self.exists():
            self.append(merge_fn(self.read(), updates_df))
            return
        self._finish_interrupted_swap()
        with cached(updates_df):
            stats = self._reach(updates_df)
            if not stats.rows:
                return
            partition_files = self._files_in(stats.folders)
            existing_df = self._load(self.path, partition_files)
            existing_bytes = sum(
                file.size_bytes for files in partition_files.values() for file in files
            )
            if self.key and stats.rows <= min(
                FEW_UPDATES, existing_bytes / _SPARSE_UPDATE_BYTES
            ):
                self._overwrite(
                    partition_files,
                    merge_small_batch(
                        existing_df, updates_df, self.key, merge_fn, stats.rows
                    ),
                )
            else:
                self._overwrite(partition_files, merge_fn(existing_df, updates_df))

    def merge_changes(self, updates_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Like ``merge``, but for batches with many no-op updates, as is common in streaming.

        A read-only first pass filters out the no-op updates, so partitions without any actual
        changes are not rewritten.
        """
        if not self.exists():
            self.merge(updates_df, merge_fn)
            return
        self._finish_interrupted_swap()
        with scratch_scope():
            updates_df, key_columns = materialize(self._located(updates_df)), list(
                self.key
            )
            changed_keys_df = find_changed_keys(
                self._read_near(updates_df), updates_df, key_columns, merge_fn
            )
            self.merge(
                updates_df.join(changed_keys_df, key_columns, "left_semi"), merge_fn
            )

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Transform,
        in_place: Transform | None = None,
    ) -> None:
        """Overwrite the partitions covered by ``affected_df`` with ``transform(existing_df)``.

        The output of ``in_place(existing_df)`` is also written. Those rows are already co-located,
        so the tasks that read them write them back to separate files without a shuffle.
        """
        if not self.exists():
            self.append(transform(self.read()))
            return
        self._finish_interrupted_swap()
        if partition_dirs := self._reach(self._located(affected_df)).folders:
            partition_files = self._files_in(partition_dirs)
            existing_df = self._load(self.path, partition_files)
            self._overwrite(
                partition_files,
                transform(existing_df),
                in_place(existing_df) if in_place else None,
            )

    def compact(self, max_files: int = 8) -> None:
        """Compact partitions with more than ``max_files`` files and a small average file size."""
        self._finish_interrupted_swap()
        dirs_to_compact = [
            partition_dir
            for partition_dir, files in self._files_by_folder().items()
            if len(files) > max_files
            and fmean(file.size_bytes for file in files) < _SMALL_FILE_BYTES
        ]
        if dirs_to_compact:
            self._swap_in(self._load(self.path, dirs_to_compact))

    def _overwrite(
        self,
        old_files: Mapping[str, Sequence[FileEntry]],
        df: DataFrame,
        colocated_df: DataFrame | None = None,
    ) -> None:
        self._swap_in(self._located(df), colocated_df)

        # Dynamic overwrite skips partitions with no output rows, so empty them explicitly.
        for partition_dir, (old_file, *_) in old_files.items():
            if self.folder.exists(old_file.path):
                empty_writer = (
                    self._load(self.path, [])
                    .drop(*self.partitions)
                    .write.mode("overwrite")
                )
                with self._new_revision():
                    empty_writer.format(self.format).save(
                        f"{self.path}/{partition_dir}"
                    )

    def _swap_in(self, df: DataFrame, colocated_df: DataFrame | None = None) -> None:
        self._write(df, "overwrite", colocated_df, partitionOverwriteMode="dynamic")

    def _finish_interrupted_swap(self) -> None:
        """Recover fully staged output from a writer that was killed mid-commit.

        The writer may have deleted a partition's old files without moving the new ones into place.
        """
        for name in self.folder.subfolders():
            is_fully_staged = name.startswith(_STAGING_PREFIX) and self.folder.exists(
                f"{name}/_SUCCESS"
            )
            if is_fully_staged and not self.folder.exists(f"{name}/_PUBLISHED"):
                self._swap_in(self._load(f"{self.path}/{name}", [""]))
                self.folder.write_lines(f"{name}/_PUBLISHED", [])

    def _load(self, base_path: str, partition_dirs: Iterable[str]) -> DataFrame:
        paths = [f"{base_path}/{partition_dir}" for partition_dir in partition_dirs]
        reader = self.spark.read.format(self.format).schema(self.schema)
        if not paths:
            return reader.load([]).limit(0)
        with file_io_settings(self.spark, len(paths)):
            return reader.load(paths, basePath=base_path).selectExpr(*self.schema.names)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        colocated_df: DataFrame | None = None,
        **options: str,
    ) -> None:
        casts = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        output_df = df.selectExpr(*casts)
        if self.partitions:
            # Rebalance to write few files per partition while splitting oversized partitions.
            output_df = output_df.hint("rebalance", *self.partitions)
        if colocated_df is not None:
            output_df = output_df.union(self._located(colocated_df).selectExpr(*casts))
        writer = output_df.write.format(self.format).mode(mode).options(**options)
        with file_io_settings(df.sparkSession), self._new_revision():
            writer.partitionBy(*self.partitions).save(self.path)

    @contextmanager
    def _new_revision(self) -> Iterator[None]:
        """Update the revision before a write, in case it is interrupted, and again afterwards."""
        self.folder.write_lines(_REVISION_FILE, [uuid4().hex])
        yield
        self.folder.write_lines(_REVISION_FILE, [uuid4().hex])

    def _located(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict(self.partitions))

    def _reach(self, df: DataFrame) -> _BatchStats:
        time_micros = F.unix_micros(self.time) if self.time else F.lit(0)
        path_segments = [
            F.concat(
                F.lit(f"{name}="),
                F.nvl(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in self.partitions
        ]
        agg_exprs = (
            F.count("*").alias("n"),
            F.min(time_micros).alias("first"),
            F.max(time_micros).alias("last"),
        )
        partition_dir = F.concat_ws("/", *path_segments).alias("folder")
        partition_stats = (
            df.groupBy(*self.partitions).agg(*agg_exprs, partition_dir).collect()
        )
        return _BatchStats(
            rows=sum(row["n"] for row in partition_stats),
            folders=[row["folder"] for row in partition_stats],
            first=min((row["first"] for row in partition_stats), default=None),
            last=max((row["last"] for row in partition_stats), default=None),
        )

    def _read_near(self, df: DataFrame) -> DataFrame:
        stats = self._reach(df)
        existing_df = self._load(self.path, self._files_in(stats.folders))
        if not self.time:
            return existing_df
        time_range = [
            F.timestamp_micros(F.lit(micros)) for micros in (stats.first, stats.last)
        ]
        return existing_df.filter(F.col(self.time).between(*time_range))

    def _files_in(self, partition_dirs: Iterable[str]) -> dict[str, list[FileEntry]]:
        """List the data files in each given partition directory, omitting empty directories."""
        partition_files = {
            path: [
                file
                for file in self.folder.files(path, bool(path))
                if not file.is_hidden
            ]
            for path in partition_dirs
        }
        return {path: files for path, files in partition_files.items() if files}

    def _files_by_folder(self) -> dict[str, list[FileEntry]]:
        """List the data files of every partition, grouped by directory."""
        partition_prefixes = tuple(f"{name}=" for name in self.partitions)
        partition_files = defaultdict(list)
        for file in self.folder.files(recursive=True):
            if file.path.startswith(partition_prefixes) and not file.is_hidden:
                partition_files[file.path.rpartition("/")[0]].append(file)
        return partition_files


def hash_partition(num_buckets: int, *columns: str) -> dict[str, Column]:
    """Build a hash bucket partition column whose name encodes the bucket count."""
    return {
        f"{_BUCKET_PREFIX}{num_buckets}": F.pmod(
            F.xxhash64(*columns), F.lit(num_buckets)
        ).cast("int")
    }


def get_partition_columns(table_dir: Folder) -> list[str]:
    """Infer a table's partition columns from its directory layout."""
    path = ""
    while partition_dirs := [
        name for name in table_dir.subfolders(path) if "=" in name.rpartition("/")[2]
    ]:
        path = partition_dirs[0]
    return [segment.partition("=")[0] for segment in path.split("/") if segment]


def parse_bucket_count(partition_columns: Sequence[str]) -> int | None:
    """Return the bucket count from a ``hash_partition`` column name, or None if there is none."""
    suffixes = [name.removeprefix(_BUCKET_PREFIX) for name in partition_columns]
    return next((int(suffix) for suffix in suffixes if suffix.isdigit()), None)
