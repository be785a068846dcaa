"""Check queries against hand-calculated results on small synthetic datasets."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_rows
from tests.samples import SALES_DATASETS, timestamp_at, write_datasets
from tillhouse.queries import analytics, cleaning, quality, reports

DEC, JAN = date(2025, 12, 1), date(2026, 1, 1)
DEC_29 = date(2025, 12, 29)
DEC_31 = date(2025, 12, 31)


def jan(day: int) -> date:
    return date(2026, 1, day)


def make_stored_row(
    day: date, customer: str, product: str, units: int | None, price: object
) -> tuple:
    return (
        day,
        customer,
        product,
        units and Decimal(units),
        Decimal(price),
        timestamp_at(0),
    )


def make_raw_row(
    row_id: int, day: date, customer: str, units: str, hour: int, file: str
) -> tuple:
    return (
        row_id,
        str(day),
        customer,
        "P001",
        None,
        units,
        "10",
        timestamp_at(hour),
        file,
        f"{file}@{hour}",
    )


# Mondays are 29 December and 5, 12 and 19 January; the week of the 12th has no sales.
STORED = [
    make_stored_row(DEC_31, "a", "P1", 1, 10),
    make_stored_row(jan(1), "a", "P2", 3, 10),
    make_stored_row(jan(1), "a", "P1", None, 10),
    make_stored_row(jan(5), "b", "P1", 1, 10),
    make_stored_row(jan(6), "b", "P2", 1, 10),
    make_stored_row(jan(7), "A", "P3", 2, 10),
    make_stored_row(jan(19), "b", "P2", 1, 51),
    make_stored_row(jan(19), "b", "P1", 17, 3),
    make_stored_row(jan(19), "b", "p1", None, 0),
]
CATALOG = [
    (1, "P1", "Vieja", "Baño", "20", timestamp_at(-48), "c.csv"),
    (2, " P1 ", "Lupa", "Baño", "4", timestamp_at(24 * 9), "c.csv"),
    (3, "P2", None, "Baño", "10", timestamp_at(0), "c.csv"),
    (4, "P3", "Atril", "Baño", "caro", timestamp_at(0), "c.csv"),
]
NORTH = "ventas_n_1_2026-01-01.csv"
AGAIN = "copia.csv"
RAW = [
    make_raw_row(1, DEC_31, "C001", "2", 48, NORTH),
    make_raw_row(2, DEC_31, "C001", "1", 0, NORTH),
    make_raw_row(3, DEC_31, " C001", "1.0", 0, NORTH),
    make_raw_row(4, DEC_31, "C001", "-1", 0, NORTH),
    make_raw_row(5, jan(1), "C002", "1", 0, NORTH),
    make_raw_row(6, DEC_31, "C001", "2", 49, AGAIN),
]
PLAN = [("n_1", DEC_31, 2), ("n_1", DEC_31, 2)]
PLAN += [("s", DEC_31, 2), ("s", jan(2), 1), ("s", jan(5), None)]
FILES = [
    ("igual.csv", timestamp_at(0), "ñ"),
    ("otro.csv", timestamp_at(1), ""),
    ("nuevo.jsonl", timestamp_at(0), ""),
]
LEDGER = [
    ("igual.csv", 2, timestamp_at(0), timestamp_at(5)),
    ("otro.csv", 0, timestamp_at(0), timestamp_at(5)),
]
LEDGER += [("ido.csv", 1, timestamp_at(0), timestamp_at(6))]

EXPECTED = {
    analytics.monthly_summary: [
        (DEC, 10, 1, 1, 10.0, 1, 1),
        (JAN, 172, 25, 8, 21.5, 3, 4),
    ],
    analytics.customer_average: [
        ("a", 40, 3, 40 / 3, 2, DEC_31, jan(1)),
        ("b", 122, 5, 24.4, 3, jan(5), jan(19)),
        ("A", 20, 1, 20.0, 1, jan(7), jan(7)),
    ],
    analytics.customer_cohort_retention: [
        (DEC, DEC, 0, 1, 1, 100.0, 10),
        (DEC, JAN, 1, 1, 1, 100.0, 30),
        (JAN, JAN, 0, 2, 2, 100.0, 142),
    ],
    analytics.daily_peaks: [
        (DEC_31, 10, None, 30, "none"),
        (jan(1), 30, 10, 10, "peak"),
        (jan(5), 10, 30, 10, "none"),
        (jan(6), 10, 10, 20, "none"),
        (jan(7), 20, 10, 102, "none"),
        (jan(19), 102, 20, None, "none"),
    ],
    analytics.product_week_over_week: [
        ("P1", DEC_29, 10, None, None),
        ("P1", jan(5), 10, 10, 0.0),
        ("P1", jan(12), 0, 10, -100.0),
        ("P1", jan(19), 51, 0, None),
        ("P2", DEC_29, 30, None, None),
        ("P2", jan(5), 10, 30, -200 / 3),
        ("P2", jan(12), 0, 10, -100.0),
        ("P2", jan(19), 51, 0, None),
        ("P3", jan(5), 20, None, None),
        ("P3", jan(12), 0, 20, -100.0),
        ("P3", jan(19), 0, 0, None),
        ("p1", jan(19), 0, None, None),
    ],
    reports.weekly_executive_report: [
        (DEC_29, 40, 3, 40 / 3, None, None, None),
        (jan(5), 40, 3, 40 / 3, 0, 0.0, None),
        (jan(12), 0, 0, 0.0, -40, -100.0, "P3"),
        (jan(19), 102, 3, 34.0, 102, None, "P1"),
    ],
    analytics.category_monthly_leaders: [
        (DEC, "P1", "Baño", "Lupa", 1, 10, 100.0),
        (JAN, "P2", "Baño", None, 1, 91, 9100 / 152),
        (JAN, "P1", "Baño", "Lupa", 2, 61, 6100 / 152),
    ],
    analytics.list_price_discounts: [
        ("P1", DEC, 1, 10, 20, 50.0),
        ("P1", JAN, 2, 61, 88, 2700 / 88),
        ("P2", JAN, 3, 91, 50, -82.0),
    ],
    quality.suspicious_prices: [(jan(19), "b", "P2", 51, 10.0, "high")],
    cleaning.catalog_orphans: [
        (jan(7), "A", "P3", 20, "catalog_row_invalid"),
        (jan(19), "b", "p1", None, "not_listed"),
    ],
    cleaning.superseded_versions: [
        (2, DEC_31, "C001", "P001", 1, 3, timestamp_at(0), 0, "repeat"),
        (3, DEC_31, "C001", "P001", 2, 1, timestamp_at(48), 10, "correction"),
        (1, DEC_31, "C001", "P001", 3, 6, timestamp_at(49), 0, "repeat"),
    ],
    quality.daily_volume_check: [
        (DEC_31, 1, 4, -3, 0.25, "compared"),
        (jan(1), 1, None, None, None, "unplanned"),
        (jan(2), 0, 1, -1, 0.0, "missing"),
        (jan(5), 0, None, None, None, "unplanned"),
    ],
    quality.shop_missing_files: [
        ("n_1", DEC_29, 2, 5, 2, timestamp_at(0), "delivered"),
        ("s", DEC_29, 3, 0, 0, None, "missing"),
        ("s", jan(5), None, 0, 0, None, "not_due"),
        (None, None, None, 1, 1, timestamp_at(49), "delivered"),
    ],
    quality.quarantine_rate_by_load_day: [
        (jan(1), 4, 1, 25.0, 25.0),
        (jan(3), 2, 0, 0.0, 100 / 6),
    ],
    quality.approx_frequent_ids: [
        ("fecha", "2025-12-31", 5),
        ("fecha", "2026-01-01", 1),
        ("id_cliente", "C001", 4),
        ("id_cliente", " C001", 1),
        ("id_cliente", "C002", 1),
        ("id_producto", "P001", 6),
    ],
    quality.repeated_loads: [
        (AGAIN, f"{AGAIN}@49", timestamp_at(49), 1, NORTH, f"{NORTH}@48")
    ],
    quality.arrival_delays: [(0, 1, 10, 50.0), (3, 1, 20, 100.0)],
    quality.drop_file_status: [
        ("igual.csv", "loaded", 2, timestamp_at(0), timestamp_at(5)),
        ("otro.csv", "changed", 0, timestamp_at(1), timestamp_at(5)),
        ("nuevo.jsonl", "new", 0, timestamp_at(0), None),
        ("ido.csv", "gone", None, None, timestamp_at(6)),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    datasets = {
        "stored_ventas": STORED,
        "raw_productos": CATALOG,
        "raw_ventas": RAW,
        "expected_volume": PLAN,
        "drop_files": FILES,
        "load_ledger": LEDGER,
    }
    return write_datasets(tmp_path_factory.mktemp("worked"), SALES_DATASETS, datasets)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_calculated_result(spark, data_dir, query):
    assert_rows(query(spark, data_dir), EXPECTED[query])
