"""Fuzz tests comparing Spark with Python reference implementations on synthetic inputs."""

import json
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
import regex as re
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.samples import make_df, write_datasets
from tests.site_model import SiteModel
from tests.site_samples import SITE_DATASETS, make_file_rows
from tillhouse.functions import parsing
from tillhouse.queries import site
from tillhouse.sources.drops import with_json_fields

# Maps each accepted date pattern to the strptime formats to try, in order.
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": ["%Y-%m-%d"],
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:[0-5]\dZ?": [
        f"%Y-%m-%d{sep}%H:%M:%S{zone}" for sep in "T " for zone in ("", "Z")
    ],
    r"\d{8}": ["%Y%m%d"],
    r"\d\d/\d\d/\d{4}": ["%m/%d/%Y", "%d/%m/%Y"],
}


def mutate_strings(seeds: list[str], alphabet: str, n: int = 4000) -> list[str]:
    """Return distinct seed variants with up to three characters inserted, replaced or deleted."""
    rng = random.Random(7)

    def mutate(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            replacement = rng.choice(alphabet) * (rng.random() < 0.8)
            text = text[:pos] + replacement + text[pos + rng.randint(0, 1) :]
        return text

    return sorted({mutate(rng.choice(seeds)) for _ in range(n)})


def make_cells_df(spark, cells: list[str]):
    return make_df(spark, list(zip(cells)), "cell string").repartition(2)


def test_parse_date_matches_reference(spark):
    def parse_expected(cell: str) -> date | None:
        for pattern, formats in DATE_FORMATS.items():
            for fmt in formats if re.fullmatch(pattern, cell.strip(), re.ASCII) else ():
                try:
                    return datetime.strptime(cell.strip(), fmt).date()
                except ValueError:
                    continue
        return None

    seeds = [
        "2024-02-29",
        "2025-11-30T23:59:59Z",
        "20250131",
        "01/12/2025",
        "31/01/0001",
    ]
    cells = mutate_strings(seeds, "00112369-/ T\t\xa0+٣")
    parsed_df = make_cells_df(spark, cells).withColumn(
        "day", parsing.parse_date(F.col("cell"))
    )
    assert_rows(parsed_df, [(cell, parse_expected(cell)) for cell in cells])


def test_parse_money_matches_reference(spark):
    def parse_expected(cell: str) -> Decimal | None:
        text = cell.strip().replace(",", ".")
        is_numeric = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
        )
        if not is_numeric or Decimal(text).copy_abs() >= Decimal("9999999999.99995"):
            return None
        return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)

    cells = mutate_strings(
        ["12,50", "-.00005", "9999999999.9999", "1.5e-3", "7"], "0059.,eE+- \xa0_d\0٣"
    )
    parsed_df = make_cells_df(spark, cells).withColumn(
        "price", parsing.parse_money(F.col("cell"))
    )
    assert_rows(parsed_df, [(cell, parse_expected(cell)) for cell in cells])


def test_json_parsing_matches_reference(spark):
    def parse_expected(line: str) -> tuple:
        try:
            fields = json.loads(line, parse_int=str, parse_float=str)
            return True, fields.get("one"), fields.get("two")
        except (ValueError, AttributeError):
            return False, None, None

    seeds = [
        '{"one":1.50,"two":"x"}',
        r'{"two": ":2.0\":3.0", "rest":[1e2], "one" : -0.0}',
    ]
    lines = mutate_strings(seeds, '""::,,{}\\ 01.e-\f')
    fields = F.col("fields")
    parsed_df = with_json_fields(make_cells_df(spark, lines), "cell")
    actual_df = parsed_df.select(
        "cell", fields.isNotNull(), fields["one"], fields["two"]
    )
    assert_rows(actual_df, [(line, *parse_expected(line)) for line in lines])


@pytest.fixture(scope="module")
def random_files() -> list[tuple]:
    rng = random.Random(11)
    tokens = [
        "[[",
        "]]",
        "[",
        "](",
        ")",
        "|",
        "!",
        "#",
        "# ",
        "## ",
        "`",
        "```",
        "%%",
        "*",
        "- ",
    ]
    tokens += [
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        " ",
        ". ",
        "\xa0",
        "\u2028",
        "/",
        "../",
        "%20",
        ":",
    ]
    tokens += [
        "a",
        "B",
        "ñ",
        "1",
        "😀",
        ".png",
        "[[a]]",
        "[a](b/1)",
        "---\n",
        "> ",
        "index",
    ]
    names = ["a", "b", "1", "ñ B", "index", "_index"]
    contents = {
        "/".join(rng.choices(names, k=rng.randint(1, 4)))
        + ".md": "".join(["x", *rng.choices(tokens, k=rng.randint(0, 120))])
        for _ in range(1500)
    }
    return make_file_rows(contents)


@pytest.mark.parametrize(
    "query",
    [
        site.site_page_text,
        site.site_page_summaries,
        site.site_page_outline,
        site.site_page_tags,
        site.site_link_extraction,
        site.site_link_resolution,
        site.site_folder_index,
        site.site_breadcrumbs,
    ],
)
def test_site_query_matches_reference(spark, tmp_path, random_files, query):
    data_dir = write_datasets(tmp_path, SITE_DATASETS, {"site_files": random_files})
    assert_rows(
        query(spark, data_dir), getattr(SiteModel(random_files), query.__name__)()
    )
