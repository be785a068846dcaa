"""Ratios, exact rounding and number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision is capped so that scaling by a power of ten preserves all seven decimal places.
_OPERAND_TYPE = "decimal(32,7)"


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def one_if_zero(value: Column) -> Column:
    return F.when(value != 0, value).otherwise(F.lit(1))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total as a double, or null if the total is zero."""
    return ratio(part.cast("double") * 100, total)


def round_to_hundredths(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, rounded half to even to an integer.

    Decimal division rounds to six places, which can turn a value close to .5 into a false tie.
    The rounding direction is therefore based on the remainder, which is exact.
    """
    dividend = F.abs(numerator).cast(_OPERAND_TYPE) * 100
    divisor = F.abs(denominator).cast(_OPERAND_TYPE)
    remainder = dividend % divisor
    floor = ((dividend - remainder) / divisor).cast("decimal(32,0)")
    round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (floor % 2 == 1)
    )
    sign = F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return (floor + round_up.cast("int")) * sign


def format_percent(part: Column, total: Column) -> Column:
    """Format part / total as an integer percentage, e.g. ``12%``. A zero total is treated as one."""
    return F.concat(
        round_to_hundredths(part, one_if_zero(total)).cast("string"), F.lit("%")
    )


def rounded_mean(total: Column, count: Column) -> Column:
    """Return total / count rounded half to even to two decimals, or zero for an empty group."""
    return (round_to_hundredths(zero_if_null(total), one_if_zero(count)) / 100).cast(
        "decimal(32,2)"
    )


def money_text(value: Column) -> Column:
    """Format an amount with two decimals, rounded half to even, e.g. ``1234.50``."""
    return F.bround(value, 2).cast("string")


def euro_text(value: Column) -> Column:
    """Format a euro amount with thousands separators and two decimals, e.g. ``€1,234.50``."""
    return F.concat(F.lit("€"), F.format_number(F.bround(value, 2), 2))


def format_count(value: Column) -> Column:
    """Format an integer with thousands separators, e.g. ``1,234``."""
    return F.format_number(value, 0)
