"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date_col: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(date_col, F.weekday(date_col))


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return the ``year`` and ``month`` partition columns for a date."""
    return {"year": F.year(date_col), "month": F.month(date_col)}
