"""Test the four rule sets against one synthetic violation at a time, and test custom steps."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import assert_rows, rows
from tests.samples import bronze
from tillhouse.operators.validation import apply_custom_steps
from tillhouse.sales import rules
from tillhouse.sales.cleaning import type_cells

LIMITS = rules.Limits(as_of=date(2026, 12, 31))

# (column overrides, strict rejection reason, passes basic, passes mask, passes first-failure)
VALIDATION_CASES = [
    ({}, "", True, True, True),
    ({"fecha": None}, "fecha inválida o faltante", False, False, True),
    ({"fecha": "2025-13-01"}, "fecha inválida o faltante", False, False, False),
    ({"fecha": "2024-12-31"}, "fecha fuera de rango", True, False, True),
    ({"fecha": "2025-01-01"}, "", True, True, True),
    ({"fecha": "2026-12-31"}, "", True, True, True),
    ({"fecha": "2027-01-01"}, "fecha fuera de rango", True, False, True),
    ({"id_cliente": " "}, "id_cliente faltante", False, False, True),
    ({"id_cliente": "NA"}, "id_cliente formato inválido", True, False, True),
    ({"id_cliente": "\tC001\xa0"}, "", True, True, True),
    ({"id_producto": None}, "id_producto faltante", False, False, True),
    ({"id_producto": "P0001"}, "id_producto formato inválido", True, False, True),
    ({"unidades": "-1"}, "unidades negativas", False, False, False),
    ({"unidades": "0"}, "unidades cero", False, True, False),
    ({"unidades": "1.5"}, "", True, True, True),
    ({"unidades": "100"}, "", True, True, True),
    ({"unidades": "100.001"}, "unidades fuera de rango", True, False, True),
    ({"unidades": "siete"}, "unidades no numéricas", False, False, False),
    ({"precio_unitario": ""}, "precio no numérico o faltante", False, False, False),
    ({"precio_unitario": "1,5"}, "", True, True, False),
    ({"precio_unitario": "-1"}, "precio negativo", False, False, False),
    ({"precio_unitario": "0"}, "", True, True, False),
    ({"precio_unitario": "1000"}, "", True, True, True),
    ({"precio_unitario": "1000.01"}, "precio fuera de rango", True, False, True),
]


def get_validation_results(rule_set, raw_df, column: str) -> list:
    return [
        result for _, result in rows(rule_set.check(raw_df).select("row_id", column))
    ]


def test_each_violation_against_each_rule_set(spark):
    overrides, strict_reasons, basic_valid, mask_valid, first_failure_valid = map(
        list, zip(*VALIDATION_CASES)
    )
    raw_df = bronze(spark, *overrides)
    assert (
        get_validation_results(rules.strict_rules(LIMITS), raw_df, "_reason")
        == strict_reasons
    )
    assert (
        get_validation_results(rules.basic_rules(), raw_df, "is_valid") == basic_valid
    )
    assert (
        get_validation_results(rules.mask_rules(LIMITS), raw_df, "is_valid")
        == mask_valid
    )
    assert (
        get_validation_results(rules.first_failure_rules(), raw_df, "is_valid")
        == first_failure_valid
    )


def test_multiple_violations_in_one_row(spark):
    raw_df = bronze(
        spark, {"id_cliente": None, "unidades": "0", "precio_unitario": "caro"}
    )
    assert get_validation_results(rules.strict_rules(LIMITS), raw_df, "_reason") == [
        "id_cliente faltante; unidades cero; precio no numérico o faltante"
    ]
    assert get_validation_results(rules.first_failure_rules(), raw_df, "_reason") == [
        rules.PRICE_UNREADABLE
    ]


def test_limits_and_null_ids_are_configurable(spark):
    raw_df = bronze(
        spark, {"id_producto": "P12345"}, {"unidades": "3"}, {"id_cliente": " NA"}
    )
    limits = replace(LIMITS, max_units=2, product_pattern="P[0-9]+")
    rule_set = replace(rules.strict_rules(limits), null_ids=["NA"])
    expected = ["", rules.UNITS_OUT_OF_RANGE, rules.CUSTOMER_MISSING]
    assert get_validation_results(rule_set, raw_df, "_reason") == expected


def test_max_date_defaults_to_today(spark):
    today = datetime.now(UTC).date()
    raw_df = bronze(
        spark, {"fecha": str(today)}, {"fecha": str(today + timedelta(days=2))}
    )
    assert get_validation_results(rules.strict_rules(), raw_df, "is_valid") == [
        True,
        False,
    ]


def test_missing_column_is_treated_as_null(spark):
    raw_df = bronze(spark, {}).drop("precio_unitario")
    assert get_validation_results(rules.basic_rules(), raw_df, "_reason") == [
        rules.PRICE_UNREADABLE
    ]


def test_custom_steps_accept_arbitrary_predicates(spark):
    @F.pandas_udf("boolean")
    def is_upper(ids: pd.Series) -> pd.Series:
        return ids.str.isupper()

    raw_df = bronze(
        spark, {}, {"unidades": None}, {"id_cliente": "c001"}, {"unidades": "1"}
    )
    filters = [("several", F.col("unidades") > 1), ("upper", is_upper("id_cliente"))]
    valid_df, filter_counts_df = apply_custom_steps(raw_df, [type_cells], filters)
    assert_rows(valid_df.select("row_id"), [(1,)])
    assert_rows(filter_counts_df, [(1, "several", 4, 2, 2), (2, "upper", 2, 1, 1)])
