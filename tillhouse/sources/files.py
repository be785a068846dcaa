"""Read selected text files from a folder, either whole or as numbered lines.

A *listing* is a DataFrame of ``path`` (relative to the folder), ``size_bytes`` and ``mtime``. It
can be arbitrarily large. A Spark scan needs explicit paths, so files are read in batches and no
process holds more than one batch of paths. File metadata in the output comes from the listing.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import SPACE
from tillhouse.scratch import union_all, materialize, with_fixed_partitions
from tillhouse.session import file_io_settings
from tillhouse.sources.filesystem import FileEntry, Folder

FILE_COLUMNS = ("path", "size_bytes", "mtime")
FILES_PER_BATCH = 50_000
BYTE_ORDER_MARK = "\ufeff"

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

# A scan task opens at most a few dozen files, so small files are repartitioned into larger tasks.
_SMALL_FILE_BYTES = 256 * 1024
_TASK_BYTES = 32 * 1024 * 1024


def build_file_listing(spark: SparkSession, entries: Iterable[FileEntry]) -> DataFrame:
    """Build a listing from any number of entries, consuming them one batch at a time."""
    batches = (
        _create_listing_df(spark, batch) for batch in batched(entries, FILES_PER_BATCH)
    )
    return union_all(batches) or _create_listing_df(spark, [])


def iter_file_batches(listing: DataFrame) -> Iterator[list[FileEntry]]:
    """Yield a listing's entries in batches of at most FILES_PER_BATCH."""
    entries = listing.select("path", "size_bytes", F.unix_micros("mtime"))
    rows = entries.take(FILES_PER_BATCH + 1)
    if len(rows) > FILES_PER_BATCH:
        num_partitions = -(-entries.count() // FILES_PER_BATCH)
        rows = entries.repartition(num_partitions, "path").toLocalIterator()
    for batch in batched(rows, FILES_PER_BATCH):
        yield [FileEntry(*row) for row in batch]


def read_all_batches(
    listing: DataFrame, read_fn: Callable[[list[FileEntry]], DataFrame]
) -> DataFrame:
    """Apply ``read_fn`` to each batch of a listing and union the results."""
    return union_all(map(read_fn, iter_file_batches(listing))) or read_fn([])


def read_whole_files(
    spark: SparkSession, folder: str, batch: Sequence[FileEntry]
) -> DataFrame:
    """Return one row per non-empty file, with its full text in ``content``."""
    non_empty_entries = [entry for entry in batch if entry.size_bytes]
    files = _scan(spark, folder, non_empty_entries, "binaryFile").drop("_split")
    total_bytes = sum(entry.size_bytes for entry in non_empty_entries)
    if total_bytes < len(non_empty_entries) * _SMALL_FILE_BYTES:
        num_partitions = max(
            spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
        )
        files = files.repartition(num_partitions, "path")
    return _add_file_metadata(files, non_empty_entries)


def is_filled(line: Column) -> Column:
    return line.rlike(f"[^{SPACE}]")


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def read_numbered_lines(
    spark: SparkSession,
    folder: str,
    batch: Sequence[FileEntry],
    per_file: Sequence[Column],
    keep_mark: bool,
) -> DataFrame:
    """Read the non-blank lines of files too large for a single task, using input splits.

    Rows have ``line``, a 0-based ``line_no`` and the ``per_file`` columns, which may reference the
    file's metadata and ``first_line``. Lines are numbered within each split, then shifted by
    offsets from a first pass that aggregates to one row per split. No line is copied or shuffled.
    """
    content = F.col("content")
    non_blank_row_id = F.col("_filled_row")
    lines = with_fixed_partitions(
        _scan(spark, folder, batch, "text", lineSep="\n")
    ).withColumns(
        {
            "_row": F.monotonically_increasing_id(),
            "_filled_row": F.when(is_filled(content), F.monotonically_increasing_id()),
        }
    )
    split_stats = lines.groupBy("path", "_split").agg(
        F.count(non_blank_row_id).alias("lines"),
        F.sum(F.octet_length(content) + 1).alias("bytes"),
        F.min("_row").alias("top_row"),
        F.min_by(non_blank_row_id.isNull(), "_row").alias("top_is_blank"),
        F.min(non_blank_row_id).alias("first_filled_row"),
        strip_carriage_return(F.min_by(content, non_blank_row_id)).alias("first_line"),
    )

    running_window = Window.partitionBy("path").orderBy("_split")
    file_window = Window.partitionBy("path")
    # Hadoop silently strips a byte order mark (BOM), so detect it by comparing line bytes to file size.
    restore_bom = F.lit(keep_mark) & (
        F.sum("bytes").over(file_window) < F.col("size_bytes")
    )
    bom_line_offset = (restore_bom & F.first("top_is_blank").over(running_window)).cast(
        "int"
    )
    preceding_line_count = (
        F.sum("lines").over(running_window) - F.col("lines") + bom_line_offset
    )
    splits = materialize(
        _add_file_metadata(split_stats, batch)
        .withColumn(
            "first_line", F.first("first_line", ignorenulls=True).over(running_window)
        )
        .select(
            "path",
            "_split",
            (preceding_line_count - F.col("first_filled_row")).alias("_shift"),
            F.when(restore_bom, F.first("top_row").over(running_window)).alias(
                "_marked_row"
            ),
            F.struct(*per_file).alias("file"),
        )
    )
    has_bom = F.col("_row") == F.col("_marked_row")
    line = F.concat_ws(
        "", F.when(has_bom, BYTE_ORDER_MARK), strip_carriage_return(content)
    )
    line_no = F.when(has_bom, 0).otherwise(non_blank_row_id + F.col("_shift"))
    return (
        lines.join(splits, ["path", "_split"])
        .filter(non_blank_row_id.isNotNull() | has_bom)
        .select("file.*", line_no.alias("line_no"), line.alias("line"))
    )


def _create_listing_df(spark: SparkSession, batch: Sequence[FileEntry]) -> DataFrame:
    types = pa.string(), pa.int64(), pa.timestamp("us", "UTC")
    rows = pa.array(map(tuple, batch), pa.struct(zip(FILE_COLUMNS, types)))
    return spark.createDataFrame(pa.Table.from_struct_array(rows))


def _add_file_metadata(rows: DataFrame, batch: Sequence[FileEntry]) -> DataFrame:
    """Join file size and mtime on ``path``. A batch is bounded, so it is safe to broadcast."""
    return rows.join(F.broadcast(_create_listing_df(rows.sparkSession, batch)), "path")


def _scan(
    spark: SparkSession,
    folder: str,
    batch: Sequence[FileEntry],
    source: str,
    **options: str,
) -> DataFrame:
    root = Folder(spark, folder)
    paths_to_alias = {
        entry.path for entry in batch if entry.is_hidden or ":" in entry.path
    }
    mount_uri, aliases, mount_options = _build_mount_aliases(
        root, sorted(paths_to_alias)
    )
    direct_paths = [
        f"{root.location}/{entry.path}"
        for entry in batch
        if entry.path not in paths_to_alias
    ]
    paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in direct_paths] + aliases
    with file_io_settings(spark, len(paths), mounted=root.mounted_path is not None):
        raw_df = spark.read.load(paths, source, **options, **mount_options)

    location = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    decoded_path = F.when(
        location.startswith(mount_uri), F.unhex("_metadata.file_name").cast("string")
    )
    return raw_df.select(
        decoded_path.otherwise(F.substr(location, F.lit(len(root.location) + 2))).alias(
            "path"
        ),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value" if source == "text" else "content")
        .cast("string")
        .alias("content"),
    )


def _build_mount_aliases(
    root: Folder, paths: Sequence[str]
) -> tuple[str, list[str], dict[str, str]]:
    """Return a ViewFs mount URI, alias paths for the files and the read options that define them.

    Spark skips names like ``_index.md`` and fails on names containing a colon. A Hadoop mount table
    exposes these files under hex-encoded names, so they are read and split like any other file.
    """
    table_id = sha256(repr((root.location, paths)).encode()).hexdigest()[:32]
    mount_uri = f"viewfs://files-{table_id}/"
    root_uri = root.uri
    links = {path.encode().hex(): f"{root_uri}/{quote(path)}" for path in paths}
    options = {
        f"fs.viewfs.mounttable.files-{table_id}.link./{alias}": target
        for alias, target in links.items()
    }
    if any(":" in path for path in paths):
        # The default local file system looks for a checksum file, whose name cannot contain a colon.
        options["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
    return mount_uri, [mount_uri + alias for alias in links], options
