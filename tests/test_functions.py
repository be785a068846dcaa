"""Unit tests for column functions. The invalid inputs are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.samples import make_df
from tillhouse.functions import dates, numbers, parsing, text


def check(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    df = make_df(spark, [(cell,) for cell in cases], f"cell {input_type}").repartition(
        1
    )
    assert_rows(df.select("cell", column_fn(F.col("cell"))), cases.items())


def to_decimals(cases: dict) -> dict:
    return {cell: value and Decimal(value) for cell, value in cases.items()}


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, settings_for_test):
    settings_for_test({"spark.sql.ansi.enabled": request.param})


def test_parse_number(spark, either_ansi_mode):
    valid = {
        ".5": "0.5",
        "5.": "5",
        "+3": "3",
        "1e1": "10",
        "1.5E-2": "0.015",
        "\xa02\t": "2",
    }
    rounded = {
        "0.0005": "0.001",
        "-0.0005": "-0.001",
        "0.0004": "0",
        "1." + "1" * 60: "1.111",
    }
    extreme = {"1e-999999999": "0", "0e99999999999": "0", "0" * 50 + "1": "1"}
    overflow = ["1000000000", "999999999.9995", "1e9", "1e999999999", "9" * 60]
    invalid = [
        None,
        "",
        " ",
        ".",
        "1,5",
        "nan",
        "inf",
        "1_0",
        "1d",
        "１",
        "1 2",
        "e1",
        "0x1",
    ]
    cases = valid | rounded | extreme | dict.fromkeys(overflow + invalid)
    check(spark, parsing.parse_number, to_decimals(cases))


def test_parse_money(spark):
    cases = {
        "12,50": "12.5",
        "3,125": "3.125",
        "2.480,75": None,
        "3 €": None,
        "-0,00005": "-1e-4",
    }
    check(spark, parsing.parse_money, to_decimals(cases))


def test_parse_date(spark, either_ansi_mode):
    valid = [
        "2025-03-04",
        " 2025-03-04T23:59:59Z",
        "2025-03-04 00:00:00",
        "20250304",
        "03/04/2025",
    ]
    invalid = [
        None,
        "2025",
        "2025-3-4",
        "2025-02-29",
        "2025-03-04T24:00:00",
        "2025-03-04Z",
    ]
    invalid += [
        "2025-03-04T10:00",
        "13/13/2025",
        "0000-01-01",
        "２０２５-03-04",
        "2025-03-4T",
    ]
    cases = dict.fromkeys(valid, date(2025, 3, 4)) | dict.fromkeys(invalid)
    check(spark, parsing.parse_date, cases | {"13/04/2025": date(2025, 4, 13)})


def test_timestamps_and_dates_ignore_session_time_zone(spark, settings_for_test):
    settings_for_test({"spark.sql.session.timeZone": "America/Los_Angeles"})
    midnight = datetime(2025, 3, 9, tzinfo=UTC)
    valid = ["2025-03-09", "2025-03-09 00:00:00", "2025-03-09T00:00:00Z"]
    valid += ["2025-03-09T02:00:00+02:00"]
    invalid = ["ayer", "2025-02-30", "2025-03-09T00:00", " 2025-03-09"]
    check(
        spark,
        parsing.parse_instant,
        dict.fromkeys(valid, midnight) | dict.fromkeys(invalid),
    )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)
    check(
        spark,
        dates.utc_date,
        {t: t.date() for t in (midnight, before_epoch)},
        "timestamp",
    )


def test_normalize_text_and_code(spark):
    names = {
        " Ñan  dú\xa0": "Nan  du",
        "n\u0303": "n",
        "nº４": "nº４",
        "\u0301 ": None,
        None: None,
    }
    check(spark, text.normalize_text, names | {"한": "\u1112\u1161\u11ab"})
    check(spark, text.normalize_code, {"\tç001": "C001", "i": "I", "": None})


def test_percentages_round_half_to_even(spark):
    cases = {
        "12.5": "12%",
        "13.5": "14%",
        "12.5000001": "13%",
        "-12.5": "-12%",
        "-0.1": "0%",
    }
    cases = {Decimal(value): expected for value, expected in cases.items()}
    check(
        spark,
        lambda value: numbers.format_percent(value, F.lit(100)),
        cases,
        "decimal(37,7)",
    )
    check(
        spark, lambda value: numbers.format_percent(value, F.lit(0)), {2: "200%"}, "int"
    )


AMOUNTS = st.decimals(-(10**18), 10**18, places=7) | st.integers(-16, 16).map(Decimal)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS.filter(bool)), min_size=40, max_size=40))
def test_round_to_hundredths_matches_exact_arithmetic(spark, pairs):
    df = make_df(spark, pairs, "a decimal(37,7), b decimal(37,7)")
    expected = [(a, b, round(100 * Fraction(a) / Fraction(b))) for a, b in pairs]
    assert_rows(df.withColumn("c", numbers.round_to_hundredths(df.a, df.b)), expected)


def test_money_formats(spark):
    amounts = [Decimal(value) for value in ("1234.505", "17.375", "0")]
    plain = ["1234.50", "17.38", "0.00"]
    euros = ["€1,234.50", "€17.38", "€0.00"]
    check(spark, numbers.money_text, dict(zip(amounts, plain)), "decimal(37,7)")
    check(spark, numbers.euro_text, dict(zip(amounts, euros)), "decimal(37,7)")
