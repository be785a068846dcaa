"""Write CSV extracts and Markdown documents for users and downstream tools."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import file_io_settings
from tillhouse.sources.filesystem import Folder

NO_DATA = "_(sin datos)_"
UNDEFINED = "—"

# Standard CSV, preserving surrounding whitespace since it may be the defect under investigation.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

Block = str | Iterable[str]


def write_csv(df: DataFrame, path: str, apart_by: str | None = None) -> None:
    """Write CSV with a header row, or only the header if the DataFrame is empty.

    If ``apart_by`` is set, partition by that column and overwrite only the partitions in ``df``.
    """
    if not apart_by:
        df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
        return
    writer = df.hint("rebalance", apart_by).write.partitionBy(apart_by)
    with file_io_settings(df.sparkSession):
        writer.options(**CSV_OPTIONS, partitionOverwriteMode="dynamic").csv(
            path, mode="overwrite"
        )


def format_markdown_table(df: DataFrame) -> Iterator[str]:
    """Render an aggregate as Markdown table lines, formatted by Spark and fetched in order."""
    cells = [
        F.regexp_replace(
            F.nvl(df[name].cast("string"), F.lit(UNDEFINED)), r"[\r\n]+", " "
        )
        for name in df.columns
    ]
    escaped = [F.replace(cell, F.lit("|"), F.lit(r"\|")) for cell in cells]
    lines = df.select(F.concat_ws(" | ", *escaped)).toLocalIterator(
        prefetchPartitions=True
    )
    return _format_table_lines(df.columns, (line for (line,) in lines))


def format_markdown_rows(
    header: Sequence[str], rows: Iterable[Sequence[object]]
) -> Iterator[str]:
    """Render a small set of rows already on the driver as Markdown table lines."""

    def format_cell(value: object) -> str:
        return (
            UNDEFINED
            if value is None
            else " ".join(str(value).splitlines()).replace("|", r"\|")
        )

    return _format_table_lines(
        header, (" | ".join(map(format_cell, row)) for row in rows)
    )


def _format_table_lines(header: Sequence[str], lines: Iterator[str]) -> Iterator[str]:
    first_line = next(lines, None)
    if first_line is None:
        yield NO_DATA
        return
    yield f"| {' | '.join(header)} |"
    yield "|" + " --- |" * len(header)
    yield f"| {first_line} |"
    yield from (f"| {line} |" for line in lines)


def write_markdown(spark: SparkSession, path: str, blocks: Iterable[Block]) -> None:
    """Write blocks (strings or iterables of lines) to one file, with a blank line after each."""

    def iter_lines() -> Iterator[str]:
        for block in blocks:
            yield from [block] if isinstance(block, str) else block
            yield ""

    folder, _, file_name = path.rpartition("/")
    Folder(spark, folder or ".").write_lines(file_name, iter_lines())
