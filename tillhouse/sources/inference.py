"""Infer the column types of each CSV drop file to detect schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import NUMBER
from tillhouse.functions.records import split_csv_line, unquote_csv_cell
from tillhouse.functions.text import matches
from tillhouse.operators.columns import compute_once

# A column gets the first type whose pattern matches all its values, falling back to string.
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d{1,18}",
    "double": NUMBER,
    "boolean": "(?i)true|false",
}


def infer_csv_schemas(lines: DataFrame) -> DataFrame:
    """Return one row per file and column, with its inferred type and non-null and null counts.

    ``lines`` comes from ``drops.read_csv_lines``. Each file's schema is inferred independently
    from all its valid records, in a single pass over all files.
    """
    is_record = F.col("record_no") > 0
    value = F.col("value")
    cells = (
        compute_once(lines, cells=split_csv_line(F.col("line")))
        .filter(F.size("cells") <= F.size("header"))
        .select("*", F.posexplode_outer("header").alias("index", "column_name"))
        .withColumn(
            "value", F.when(is_record, unquote_csv_cell(F.get("cells", F.col("index"))))
        )
    )
    candidate_types = [
        F.when(F.bool_and(matches(value, pattern)), name)
        for name, pattern in TYPE_PATTERNS.items()
    ]
    return cells.groupBy(
        "_source_file", (F.col("index") + 1).alias("pos"), "column_name"
    ).agg(
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        F.count(value).alias("filled"),
        F.count_if(is_record & value.isNull()).alias("missing"),
    )
