"""Validate rows against rules and apply caller-supplied transforms and filters."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_SEPARATOR = "; "


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a row with ``reason`` if ``broken`` is true; false and null both pass."""

    reason: str
    broken: Column


def validate_all(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``is_valid`` and a ``_reason`` listing every failed rule in order (empty if none)."""
    reasons = F.when(F.col("is_valid"), "").otherwise(join_reasons(*_reasons(rules)))
    return validate_mask(df, rules).withColumn("_reason", reasons)


def validate_first(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``is_valid`` and the ``_reason`` of the first failed rule (null if none)."""
    first_reason = F.coalesce(*_reasons(rules), F.lit(None).cast("string"))
    return validate_mask(df, rules).withColumn("_reason", first_reason)


def validate_mask(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add only the ``is_valid`` column."""
    return df.withColumn("is_valid", passes(rules))


def passes(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true where no rule fails."""
    any_failed = reduce(operator.or_, (rule.broken for rule in rules), F.lit(False))
    return ~any_failed.eqNullSafe(True)


def _reasons(rules: Sequence[Rule]) -> list[Column]:
    return [F.when(rule.broken, rule.reason) for rule in rules]


def join_reasons(*reasons: Column) -> Column:
    """Concatenate individual reasons into a ``_reason`` string, skipping nulls."""
    return F.concat_ws(REASON_SEPARATOR, *reasons)


def split_reasons(reason: Column) -> Column:
    """Split a ``_reason`` string into an array of individual reasons."""
    return F.split(reason, REASON_SEPARATOR)


class ValidationSplit(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def split_valid(validated: DataFrame) -> ValidationSplit:
    """Split validated rows into those that passed and those to quarantine."""
    return ValidationSplit(
        valid=validated.where("is_valid").drop("is_valid", "_reason"),
        rejected=validated.where("NOT is_valid").drop("is_valid"),
    )


class StepResult(NamedTuple):
    survivors: DataFrame
    funnel: DataFrame


def apply_custom_steps(
    df: DataFrame,
    transforms: Sequence[Callable[[DataFrame], DataFrame]],
    filters: Sequence[tuple[str, Column]],
) -> StepResult:
    """Apply the transforms, then the named filters, in order.

    A filter is any boolean column, including a pandas UDF, and keeps the rows where it is true.
    The funnel reports each filter's input, output and removed row counts, computed in one pass.
    """
    for transform in transforms:
        df = df.transform(transform)
    predicates = (predicate.eqNullSafe(True) for _, predicate in filters)
    cumulative_masks = list(accumulate(predicates, operator.and_, initial=F.lit(True)))

    counts = df.agg(
        F.array(*[F.count_if(mask) for mask in cumulative_masks]).alias("alive")
    )
    filter_names = F.array(*[F.lit(name) for name, _ in filters]).cast("array<string>")
    rows_in = F.get("alive", F.col("index"))
    rows_out = F.get("alive", F.col("index") + 1)
    funnel = counts.select(
        "alive", F.posexplode(filter_names).alias("index", "rule")
    ).select(
        (F.col("index") + 1).alias("pos"),
        "rule",
        rows_in.alias("rows_in"),
        rows_out.alias("rows_out"),
        (rows_in - rows_out).alias("rows_removed"),
    )
    return StepResult(df.where(cumulative_masks[-1]), funnel)
