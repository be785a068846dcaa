"""Validation rule sets that determine whether a raw sale line is accepted or quarantined.

Rules read raw values from the original columns and typed values from the ``sale`` struct.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.parsing import parse_date, parse_money, parse_number
from tillhouse.functions.text import matches, trim_to_null
from tillhouse.operators.columns import isolate_codegen, compute_once, conform_columns
from tillhouse.operators.validation import (
    Rule,
    validate_all,
    validate_first,
    validate_mask,
)
from tillhouse.sales.schema import SALE_RAW_COLUMNS, SALE_VALUES

# Rejection reasons, exactly as they appear in quarantine files and reports.
CORRUPT_RECORD = "registro corrupto"
DATE_UNREADABLE = "fecha inválida o faltante"
DATE_OUT_OF_RANGE = "fecha fuera de rango"
CUSTOMER_MISSING = "id_cliente faltante"
CUSTOMER_MALFORMED = "id_cliente formato inválido"
PRODUCT_MISSING = "id_producto faltante"
PRODUCT_MALFORMED = "id_producto formato inválido"
PRODUCT_UNKNOWN = "id_producto fuera de catálogo"
UNITS_UNREADABLE = "unidades no numéricas"
UNITS_NEGATIVE = "unidades negativas"
UNITS_ZERO = "unidades cero"
UNITS_OUT_OF_RANGE = "unidades fuera de rango"
UNITS_FRACTIONAL = "unidades no enteras"
UNITS_NOT_POSITIVE = "unidades debe ser positivo"
PRICE_UNREADABLE = "precio no numérico o faltante"
PRICE_NEGATIVE = "precio negativo"
PRICE_OUT_OF_RANGE = "precio fuera de rango"
PRICE_NOT_POSITIVE = "precio debe ser positivo"


@dataclass(frozen=True)
class Limits:
    """Limits for the strict rules. Bounds are inclusive; patterns must match the entire ID.

    If ``as_of`` is unset, the latest valid date is the UTC date at validation time, so the limit
    advances in a long-running stream.
    """

    min_date: date = date(2025, 1, 1)
    as_of: date | None = None
    max_units: float = 100
    max_price: float = 1000
    customer_pattern: str = r"C\d{3}"
    product_pattern: str = r"P\d{3}"


def parse_sales(raw_df: DataFrame, null_ids: Sequence[str] = ()) -> DataFrame:
    """Add a ``sale`` struct with the typed key and measures. IDs in ``null_ids`` become null."""

    def parse_id(column: Column) -> Column:
        text = trim_to_null(column)
        return F.when(~text.isin(*null_ids), text) if null_ids else text

    parsers = zip(
        SALE_VALUES, (parse_date, parse_id, parse_id, parse_number, parse_money)
    )
    sale = F.struct(
        *[isolate_codegen(parse(F.col(name))).alias(name) for name, parse in parsers]
    )
    parsed_df = conform_columns(raw_df, SALE_RAW_COLUMNS, keep_extra=True).withColumn(
        "sale", sale
    )
    return compute_once(parsed_df, sale=F.col("sale"))


@dataclass(frozen=True)
class RuleSet:
    """Validation rules in reporting order, and the validator that applies them."""

    rules: Sequence[Rule]
    validate: Callable[[DataFrame, Sequence[Rule]], DataFrame] = validate_all
    null_ids: Sequence[str] = ()

    @property
    def gives_reasons(self) -> bool:
        return self.validate is not validate_mask

    def check(self, raw_df: DataFrame) -> DataFrame:
        """Validate rows, adding ``sale`` if missing. Corrupt records skip all other rules."""
        parsed_df = (
            raw_df if "sale" in raw_df.columns else parse_sales(raw_df, self.null_ids)
        )
        if "corrupt" not in raw_df.columns:
            return self.validate(parsed_df, self.rules)
        is_corrupt = F.col("corrupt")
        guarded_rules = [
            Rule(rule.reason, ~is_corrupt & rule.broken) for rule in self.rules
        ]
        return self.validate(
            parsed_df, [Rule(CORRUPT_RECORD, is_corrupt), *guarded_rules]
        )


def strict_rules(limits: Limits | None = None) -> RuleSet:
    """Return the default rules: every value must be present, well formed and within limits."""
    limits = limits or Limits()
    as_of = limits.as_of or utc_date(F.current_timestamp())
    sale_date, customer_id, product_id, units, price = _typed_values()
    return RuleSet(
        [
            Rule(DATE_UNREADABLE, sale_date.isNull()),
            Rule(DATE_OUT_OF_RANGE, ~sale_date.between(limits.min_date, as_of)),
            Rule(CUSTOMER_MISSING, customer_id.isNull()),
            Rule(CUSTOMER_MALFORMED, ~matches(customer_id, limits.customer_pattern)),
            Rule(PRODUCT_MISSING, product_id.isNull()),
            Rule(PRODUCT_MALFORMED, ~matches(product_id, limits.product_pattern)),
            Rule(UNITS_UNREADABLE, units.isNull()),
            Rule(UNITS_NEGATIVE, units < 0),
            Rule(UNITS_ZERO, units == 0),
            Rule(UNITS_OUT_OF_RANGE, units > limits.max_units),
            Rule(PRICE_UNREADABLE, price.isNull()),
            Rule(PRICE_NEGATIVE, price < 0),
            Rule(PRICE_OUT_OF_RANGE, price > limits.max_price),
        ]
    )


def basic_rules() -> RuleSet:
    """Return lenient rules that do not check upper limits, date range or ID formats."""
    sale_date, customer_id, product_id, units, price = _typed_values()
    return RuleSet(
        [
            Rule(DATE_UNREADABLE, sale_date.isNull()),
            Rule(CUSTOMER_MISSING, customer_id.isNull()),
            Rule(PRODUCT_MISSING, product_id.isNull()),
            Rule(UNITS_UNREADABLE, units.isNull()),
            Rule(UNITS_NEGATIVE, units < 0),
            Rule(UNITS_ZERO, units == 0),
            Rule(PRICE_UNREADABLE, price.isNull()),
            Rule(PRICE_NEGATIVE, price < 0),
        ]
    )


def mask_rules(limits: Limits | None = None) -> RuleSet:
    """Return the strict rules as a pass/fail check without reasons, allowing zero units."""
    rules = [rule for rule in strict_rules(limits).rules if rule.reason != UNITS_ZERO]
    return RuleSet(rules, validate_mask)


def first_failure_rules() -> RuleSet:
    """Return rules that require parseable, positive measures and report only the first failure.

    Missing dates are allowed and IDs are not checked. Prices with a decimal comma are rejected.
    """
    sale_date, _, _, units, price = _typed_values()
    return RuleSet(
        [
            Rule(
                DATE_UNREADABLE,
                sale_date.isNull() & trim_to_null(F.col("fecha")).isNotNull(),
            ),
            Rule(UNITS_UNREADABLE, units.isNull()),
            Rule(
                PRICE_UNREADABLE,
                price.isNull() | F.col("precio_unitario").contains(","),
            ),
            Rule(UNITS_NOT_POSITIVE, units <= 0),
            Rule(PRICE_NOT_POSITIVE, price <= 0),
        ],
        validate_first,
    )


def warehouse_rules() -> RuleSet:
    """Return the basic rules, except that units must be integers and may be zero."""
    integer_rule = Rule(UNITS_FRACTIONAL, F.col("sale.unidades") % 1 > 0)
    return RuleSet(
        [
            integer_rule if rule.reason == UNITS_ZERO else rule
            for rule in basic_rules().rules
        ]
    )


def _typed_values() -> list[Column]:
    return [F.col("sale")[name] for name in SALE_VALUES]
