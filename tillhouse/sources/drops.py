"""File discovery, load order and raw text record parsing for the drop folder."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.records import (
    split_csv_line,
    csv_unquote,
    unquote_csv_cell,
    extract_json_object,
    parse_json_values,
)
from tillhouse.functions.text import SPACE
from tillhouse.operators.columns import isolate_codegen, compute_once
from tillhouse.operators.ordering import running_count
from tillhouse.scratch import checkpoint
from tillhouse.sources.files import (
    BYTE_ORDER_MARK,
    build_file_listing,
    is_filled,
    read_all_batches,
    read_numbered_lines,
    read_whole_files,
    strip_carriage_return,
)
from tillhouse.sources.filesystem import FileEntry, Folder

# File extensions in load order. A record loaded later supersedes its earlier version.
FORMATS = ("csv", "ndjson", "jsonl")

# Files up to this size are read by one task and larger ones in splits, with the same result.
MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024

_FIRST_NON_BLANK_LINE = rf"(?dm)^(?=.*?[^{SPACE}])(.*?)\r?$"


def list_drops(spark: SparkSession, folder: str) -> DataFrame:
    """List the loadable files at the top level of the folder, including empty files."""
    return build_file_listing(spark, filter(is_drop, Folder(spark, folder).files()))


def is_drop(entry: FileEntry) -> bool:
    """Return whether a file is at the folder's top level and has an extension in ``FORMATS``."""
    return "/" not in entry.path and entry.path.endswith(
        tuple(f".{ext}" for ext in FORMATS)
    )


def file_format(file_name: Column) -> Column:
    return F.substring_index(file_name, ".", -1)


def load_order_key() -> list[Column]:
    """Return the load-order sort key for ``_source_file``: format, then file name."""
    file_name = F.col("_source_file")
    return [F.array_position(F.lit(list(FORMATS)), file_format(file_name)), file_name]


def batch_id() -> Column:
    """Identify a file version by hashing its ``path``, ``size_bytes`` and ``mtime``."""
    return F.md5(F.concat_ws("/", "path", "size_bytes", F.unix_micros("mtime")))


def build_drop_manifest(files: DataFrame) -> DataFrame:
    """Return the loadable files in a listing, with their ``format`` and ``_batch_id``."""
    path = F.col("path")
    return files.filter(path.rlike(rf"\A[^/]*\.(?:{'|'.join(FORMATS)})\z")).select(
        path.alias("_source_file"),
        file_format(path).alias("format"),
        "size_bytes",
        "mtime",
        batch_id().alias("_batch_id"),
    )


def with_load_order(manifest: DataFrame) -> DataFrame:
    """Add a 1-based ``load_order`` column to the manifest."""
    return running_count(checkpoint(manifest), [], load_order_key(), "load_order")


def read_drops(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    listing: DataFrame | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read all records from the loadable files in a listing, matching columns by name.

    ``listing`` defaults to the folder's listing. In addition to ``columns``, each record has its
    file's ``_source_file``, ``_batch_id`` and ``mtime``, a 1-based ``record_no``, and an
    ``_extra`` map of all other fields. A ``corrupt`` record has no parsed values and keeps its
    raw text in ``_line``.
    """
    batch_reader = partial(
        read_batch, spark, folder, columns, whole_file_bytes=whole_file_bytes
    )
    return read_all_batches(listing or list_drops(spark, folder), batch_reader)


def read_batch(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    batch: Sequence[FileEntry],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read one batch of files like ``read_drops``, for jobs that write one batch at a time."""
    line_reader = partial(
        _read_lines, spark, folder, batch, whole_file_bytes=whole_file_bytes
    )
    csv_records = _parse_csv_records(line_reader(headed=True), columns)
    return csv_records.unionByName(
        _parse_json_records(line_reader(headed=False), columns)
    )


def read_csv_drops(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read only CSV files, with the same output schema as ``read_drops``.

    A record with more cells than its header is marked corrupt.
    """
    return _parse_csv_records(read_csv_lines(spark, folder, listing), columns)


def read_ndjson_drops(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read only newline-delimited JSON files, with the same output schema as ``read_drops``.

    A line that is not exactly one JSON object is marked corrupt.
    """
    line_reader = partial(_read_lines, spark, folder, headed=False)
    return _parse_json_records(
        read_all_batches(listing or list_drops(spark, folder), line_reader), columns
    )


def read_csv_lines(
    spark: SparkSession, folder: str, listing: DataFrame | None = None
) -> DataFrame:
    """Read the lines of a folder's CSV files, with the same output schema as ``split_lines``."""
    line_reader = partial(_read_lines, spark, folder, headed=True)
    return read_all_batches(listing or list_drops(spark, folder), line_reader)


def split_lines(files: DataFrame, headed: bool) -> DataFrame:
    """Split whole files into one row per non-blank ``line``, with lineage and ``record_no``.

    If ``headed`` is true, the first line is record 0 and its cells are added to every row as
    ``header``.
    """
    content = F.col("content")
    if headed:
        without_bom = F.when(
            content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
        )
        files = files.withColumn("content", without_bom.otherwise(content))
    index, line = F.col("index"), F.col("line")
    non_blank_lines = F.filter(F.split(content, "\n"), is_filled)
    # Use an outer explode: otherwise Spark splits each file twice more to check that it has lines.
    return (
        files.withColumn(
            "first_line", F.regexp_extract(content, _FIRST_NON_BLANK_LINE, 1)
        )
        .select(*_file_columns(headed), non_blank_lines.alias("lines"))
        .select("*", F.posexplode_outer("lines").alias("index", "line"))
        .filter(index.isNotNull())
        .withColumns(
            {
                "record_no": _record_no(index, headed),
                "line": strip_carriage_return(line),
            }
        )
        .drop("lines", "index")
    )


def with_json_fields(df: DataFrame, column: str) -> DataFrame:
    """Add a ``fields`` map of field names to text values; null if the column is not a JSON object."""
    json_text = F.col(column)
    parsed_df = compute_once(df, fields=parse_json_values(json_text))
    return compute_once(
        parsed_df, fields=extract_json_object(json_text, F.col("fields"))
    )


def add_load_metadata(
    records: DataFrame, ingest_ts: datetime | Column, label: str | None = None
) -> DataFrame:
    """Add the ingestion timestamp and load label to the records' file-level lineage columns."""
    return records.withColumns(
        {"_ingest_ts": F.lit(ingest_ts), "_load_label": F.lit(label).cast("string")}
    )


def _read_lines(
    spark: SparkSession,
    folder: str,
    batch: Sequence[FileEntry],
    headed: bool,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read lines from the batch's CSV files if ``headed`` is true, otherwise its JSON files."""
    matching_files = [
        entry
        for entry in batch
        if is_drop(entry) and entry.path.endswith(".csv") == headed
    ]
    small_files = [
        entry for entry in matching_files if entry.size_bytes <= whole_file_bytes
    ]
    large_files = [
        entry for entry in matching_files if entry.size_bytes > whole_file_bytes
    ]
    lines = split_lines(read_whole_files(spark, folder, small_files), headed)
    if not large_files:
        return lines
    numbered_lines = read_numbered_lines(
        spark, folder, large_files, _file_columns(headed), not headed
    )
    records = numbered_lines.withColumn(
        "record_no", _record_no(F.col("line_no"), headed)
    )
    return lines.unionByName(records.drop("line_no"))


def _parse_csv_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    header, cells = F.col("header"), F.col("cells")
    rows = compute_once(
        lines.filter("record_no > 0"), cells=split_csv_line(F.col("line"))
    )
    is_valid = F.size(cells) <= F.size(header)

    def get_cell(name: str | Column) -> Column:
        return F.when(
            is_valid, F.get(cells, (F.array_position(header, name) - 1).cast("int"))
        )

    cells_df = rows.withColumns(
        {f"_cell_{name}": isolate_codegen(get_cell(name)) for name in columns}
    )
    values = {
        name: isolate_codegen(unquote_csv_cell(F.col(f"_cell_{name}")))
        for name in columns
    }
    extra_columns = F.array_except(header, F.lit(list(columns)))
    extra_fields = F.map_from_arrays(
        extra_columns,
        F.transform(extra_columns, lambda name: unquote_csv_cell(get_cell(name))),
    )
    matched_count = sum(F.array_contains(header, name).cast("int") for name in columns)
    extra_or_empty = F.when(F.size(header) > matched_count, extra_fields).otherwise(
        F.create_map()
    )
    return _build_records(cells_df, values, extra_or_empty, ~is_valid)


def _parse_json_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = F.col("fields")
    extra_fields = F.map_filter(fields, lambda name, _: ~name.isin(*columns))
    values = {name: fields[name] for name in columns}
    return _build_records(
        with_json_fields(lines, "line"), values, extra_fields, fields.isNull()
    )


def _file_columns(headed: bool) -> list[Column]:
    lineage = [
        F.col("path").alias("_source_file"),
        batch_id().alias("_batch_id"),
        F.col("mtime"),
    ]
    if not headed:
        return lineage
    return [
        *lineage,
        F.transform(split_csv_line(F.col("first_line")), csv_unquote).alias("header"),
    ]


def _record_no(line_no: Column, headed: bool) -> Column:
    return line_no.cast("bigint") + (0 if headed else 1)


def _build_records(
    lines: DataFrame,
    values: dict[str, Column],
    extra_fields: Column,
    is_corrupt: Column,
) -> DataFrame:
    return lines.select(
        "_source_file",
        "record_no",
        *[value.alias(name) for name, value in values.items()],
        is_corrupt.alias("corrupt"),
        F.when(~is_corrupt, extra_fields).alias("_extra"),
        F.when(is_corrupt, F.col("line")).alias("_line"),
        "_batch_id",
        "mtime",
    )
