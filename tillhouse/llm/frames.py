"""Helpers for adding columns to a caller's DataFrame, regardless of its existing column names."""

from collections.abc import Callable, Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import SLICE_BYTES, slice_by_bytes

# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def per_text(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text by applying ``batch_fn`` to size-bounded Arrow slices."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[rows]) for rows in slice_by_bytes(texts, max_bytes)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(sanitize_text(column))


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns without downstream filters recomputing it."""
    temp_name = unused_column_name(df, "fields")
    struct_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_name))
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in field_names}
    ).drop(temp_name)


def row_identity(id_column: str, text_column: str) -> dict[str, Column]:
    """Build a non-null composite key that distinguishes documents with null or duplicate ids."""
    return {
        "doc": F.coalesce(F.col(id_column).cast("bigint"), F.lit(NULL_ID_SENTINEL)),
        "digest": F.xxhash64(F.col(text_column).cast("string")),
    }


def with_temp_columns(
    df: DataFrame, columns: Mapping[str, Column]
) -> tuple[DataFrame, list[str]]:
    """Add temporary columns under unused names, and return the DataFrame and those names."""
    temp_columns = {
        unused_column_name(df, base_name): expr for base_name, expr in columns.items()
    }
    return df.withColumns(temp_columns), list(temp_columns)
