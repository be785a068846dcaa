"""Lenient parsers for raw cells. Malformed values become null instead of failing the job.

Each parser has a fast path for the most common format, which costs one pattern check and one cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import matches, trim

UNITS_TYPE = "decimal(12,3)"
PRICE_TYPE = "decimal(14,4)"

PLAIN_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
NUMBER = rf"{PLAIN_NUMBER}(?:[eE][+-]?\d++)?"

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"

# Supported date formats as (pattern, ISO replacement) pairs, in order of precedence.
_DATE_FORMS = (
    (f"({_ISO_DATE})(?:{_TIME}Z?)?", "$1"),
    (rf"({_YEAR})(\d\d)(\d\d)", "$1-$2-$3"),
    (rf"(\d\d)/(\d\d)/({_YEAR})", "$3-$1-$2"),
    (rf"(\d\d)/(\d\d)/({_YEAR})", "$3-$2-$1"),
)


def parse_number(cell: Column) -> Column:
    """Parse a quantity, allowing a decimal point and an optional exponent.

    Extra decimal places are rounded half away from zero. Values that overflow the type become null.
    """
    is_single_digit = (F.octet_length(cell) == 1) & cell.between("0", "9")
    fallback = _parse_decimal(cell, UNITS_TYPE)
    return F.when(is_single_digit, cell.try_cast("int").cast(UNITS_TYPE)).otherwise(
        fallback
    )


def parse_money(cell: Column) -> Column:
    """Parse a price like ``parse_number``, also accepting a comma as the decimal separator."""
    return _parse_decimal(F.replace(cell, F.lit(","), F.lit(".")), PRICE_TYPE)


def _parse_decimal(cell: Column, decimal_type: str) -> Column:
    # Casting an extreme exponent directly to decimal overflows instead of returning null.
    trimmed = trim(cell)
    magnitude = F.abs(trimmed.try_cast("double"))
    bounded = F.when(magnitude < 1e-40, "0").when(magnitude < 1e40, trimmed)
    return (
        F.when(matches(cell, PLAIN_NUMBER), cell)
        .when(matches(trimmed, NUMBER), bounded)
        .try_cast(decimal_type)
    )


def parse_date(cell: Column) -> Column:
    """Parse a cell using the first format that yields a valid date.

    The formats are yyyy-MM-dd with an optional time of day, yyyyMMdd, MM/dd/yyyy and dd/MM/yyyy.
    """
    trimmed = trim(cell)
    fast_path = F.when(matches(cell, _ISO_DATE), cell)
    fallbacks = [
        F.when(matches(trimmed, pattern), F.regexp_replace(trimmed, pattern, iso))
        for pattern, iso in _DATE_FORMS
    ]
    return F.coalesce(
        *[candidate.try_cast("date") for candidate in (fast_path, *fallbacks)]
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp. A missing time defaults to midnight and a missing offset to UTC."""
    return (
        F.when(matches(text, _ISO_DATE), F.concat(text, F.lit("T00:00:00Z")))
        .when(matches(text, _ISO_DATE + _TIME), F.concat(text, F.lit("Z")))
        .when(matches(text, _ISO_DATE + _TIME + _OFFSET), text)
        .try_cast("timestamp")
    )
