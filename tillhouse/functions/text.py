"""Unicode-aware text trimming, splitting and normalization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"


def trim(text: Column) -> Column:
    """Strip all Unicode whitespace from both ends; Spark's default strips only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_to_null(cell: Column) -> Column:
    """Trim a cell, returning null if the result is empty.

    Nearly every cell starts and ends with printable ASCII, and checking for that is much cheaper
    than trimming.
    """
    is_trimmed = cell.between("!", "~") & cell.substr(-1, 1).between("!", "~")
    return F.when(is_trimmed, cell).otherwise(empty_to_null(trim(cell)))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def collapse_space(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def words(collapsed_text: Column) -> Column:
    """Split the output of ``collapse_space`` into words. Empty text yields an empty array."""
    return F.array_remove(F.split(collapsed_text, " "), "")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def natural_sort_key(text: Column) -> Column:
    """Build a case- and accent-insensitive sort key that orders numbers by value (2 before 10)."""

    def add_length_prefix(token: Column) -> Column:
        digits = F.ltrim(token, F.lit("0"))
        return F.when(
            token.rlike(r"\d"), F.format_string("%09d%s", F.length(digits), digits)
        )

    tokens = F.regexp_extract_all(text, F.lit(r"\d+|\D+"), 0)
    parts = F.transform(
        tokens, lambda token: F.coalesce(add_length_prefix(token), token)
    )
    return F.collate(F.array_join(parts, ""), "UNICODE_CI_AI")


def fold_accents(text: Column) -> Column:
    """Apply NFD normalization and remove nonspacing marks, so that ``ñ`` becomes ``n``.

    Spark has no built-in Unicode normalization, so non-ASCII values go through one Arrow UDF.
    """

    @F.arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    non_ascii = F.when(F.octet_length(text) != F.length(text), text)
    return F.coalesce(F.regexp_replace(decompose(non_ascii), r"\p{Mn}", ""), text)


def normalize_text(text: Column) -> Column:
    """Strip accents and trim; blank text becomes null."""
    return trim_to_null(fold_accents(text))


def normalize_code(code: Column) -> Column:
    """Normalize an identifier and convert it to uppercase."""
    return F.upper(normalize_text(code))
