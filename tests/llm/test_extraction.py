"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df
from tillhouse.llm import extraction
from tillhouse.llm.extraction import find_max_subarray, main_text, weights_from_counts
from tillhouse.llm.queries import page_main_texts

FIRST = ("first " * 40).strip()
SECOND = ("second " * 30).strip()
ARTICLE_HTML = f"<h1>The title</h1>\n<p>{FIRST}</p>\n<p>{SECOND}<p>End."
ARTICLE_TEXT = f"The title {FIRST} {SECOND} End."
LINKS = "<ul>" + '<li><a href="/x">Some other page</a></li>' * 8 + "</ul>"
FILLER_HTML = f"<p>{'chatter ' * 200}</p>"

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{FILLER_HTML}</aside></main><footer>{FILLER_HTML}</footer>",
    "named blocks": f'<div id="menu">{LINKS}</div><div class="cookie-notice">{FILLER_HTML}</div>'
    f'<div class="post has-sidebar">{ARTICLE_HTML}</div><div id="readerComments">{FILLER_HTML}</div>',
    "unnamed blocks": f"<div><div>{LINKS}</div><div>Buy this fine thing now</div></div>"
    f"<div><div>{ARTICLE_HTML}</div></div><div><div>Written and hosted by somebody</div></div>",
    "unnamed text outside the article": f"<div>{FILLER_HTML}</div><article>{ARTICLE_HTML}</article>{FILLER_HTML}",
    "unnamed text beside the article": f"<main>{FILLER_HTML}<article>{ARTICLE_HTML}</article>{FILLER_HTML}</main>",
    "comments as articles": f"<article>{ARTICLE_HTML}<section class=comments><article>{FILLER_HTML}"
    "</article></section></article>",
    "interruptions": "<article>"
    + ARTICLE_HTML.replace(
        "<p>End", f"</p><div class='ad'>{FILLER_HTML}</div><form>{LINKS}</form><p>End"
    )
    + "</article>",
    "title in a header": "<ARTICLE><header>"
    + ARTICLE_HTML.replace("</h1>", "</h1></header>"),
    "unclosed menu": f"<div><nav><a>Home</div><main>{ARTICLE_HTML}",
    "page in a form": f"<form><div>{LINKS}</div><main>{ARTICLE_HTML}</main></form>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article></form>",
    "wrapped with a sidebar": f'<p>Welcome</p><div class="content-sidebar-wrap"><article>{ARTICLE_HTML}'
    f'</article><div class="sidebar">{FILLER_HTML}</div></div>',
    "wrapped twice": f'<form><div class="menu-push"><article>{ARTICLE_HTML}</article></div></form>',
    "wrapped with comments": f"<form><article>{ARTICLE_HTML}</article><div id=comments><article>{FILLER_HTML}"
    "</article></div></form>",
    "wrapped without landmarks": f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div></form>",
    "wrapped beside a teaser": f"<article>Teaser</article><form>{LINKS}<article>{ARTICLE_HTML}</form>",
    "only comments as articles": f"<div>{ARTICLE_HTML}</div><div id=comments><article>{FILLER_HTML}</div>",
    "long sidebar": f"<div>{ARTICLE_HTML}</div><div class=sidebar>{FILLER_HTML}</div>",
    "hidden article": f"<div>{ARTICLE_HTML}</div><form hidden><article>{FILLER_HTML}</article></form>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module", params=["expected", "learned"])
def weights(request, spark, sample_dir):
    if request.param == "expected":
        return weights_from_counts({})
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    return extraction.fit_weights(extraction.label_articles(pages))


@given(st.lists(st.integers(-5, 5), max_size=15))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert main_text(LAYOUTS[layout], weights) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("a &amp;lt; &#x1F600;&nbsp;&copy;\n\t b", "a &lt; 😀 © b"),
        ("un<b>broken</b><br>line<!-- <p>no</p> -->s", "unbroken lines"),
        ('<a title="1 > 0" href=x>link</a> 1 < 2 > 0 <a>end</a>', "link 1 < 2 > 0 end"),
        ('a<script>x = "</p></article>"</script>b<style>p {}</style>', "ab"),
        (
            "<h2 id=comments>Kept</h2><p hidden>no</p><span style='display: none'>no</span>",
            "Kept",
        ),
        ("<table><tr><td>a<td>b</table><svg/>c", "a b c"),
    ],
)
def test_converts_markup_to_plain_text(weights, markup, text):
    assert main_text(f"<title>no</title><article>{markup}</article>", weights) == text


def test_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all(
        (weight > 0) == (kind in ("text", "link"))
        for (_, kind), weight in weights.items()
    )


def test_learns_content_tags_from_labels(spark):
    page = "<hr><div>one two three</div><div>four five</div><hr><hr>six seven"
    labelled_df = make_df(
        spark, [(page, 0, page.index("<hr><hr>"))] * 500, "html string, a int, b int"
    )
    learned_weights = extraction.fit_weights(
        labelled_df.toDF("html", "main_start", "main_stop")
    )
    assert main_text(page, weights_from_counts({})) == "one two three"
    assert main_text(page, learned_weights) == "one two three four five"


def test_handles_edge_case_pages_and_empty_input(spark):
    expected_by_html = {
        None: "",
        "": "",
        "plain": "plain",
        "<nav>only a menu</nav>": "",
        "<div>" * 50_000 + "deep" + "</b>" * 50_000: "deep",
        "cut " + '<a b="' * 50_000: "cut",
        "<article>" + "<p>word " * 50_000: ("word " * 50_000).strip(),
    }
    pages = with_conflicting_columns(
        make_df(spark, list(zip(expected_by_html)) * 2, "html string")
    )
    learned_weights = extraction.fit_weights(extraction.label_articles(pages))
    result_df = extraction.extract_main_text(pages, learned_weights).select(
        "text", "n_chars"
    )
    assert_rows(
        result_df, [(text, len(text)) for text in expected_by_html.values()] * 2
    )
    empty_df = pages.limit(0)
    assert extraction.fit_weights(
        extraction.label_articles(empty_df)
    ) == weights_from_counts({})
    assert extraction.extract_main_text(empty_df, learned_weights).collect() == []


def test_extracts_held_out_pages_without_semantic_markup(spark, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    learned_weights = extraction.fit_weights(
        extraction.label_articles(pages.filter("page_id % 2 = 0"))
    )
    held_out = [row.html for row in pages.filter("page_id % 2 = 1").collect()]
    tag_pattern = re.compile(r"<(/?)(article|nav|footer|div)[^>]*>")
    stripped_pages = [tag_pattern.sub(r"<\1div>", page) for page in held_out]
    is_correct = [
        main_text(stripped, learned_weights) == extract_article_text(page)
        for stripped, page in zip(stripped_pages, held_out)
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)


def test_query_extracts_every_article(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    result_df = page_main_texts(spark, sample_dir).select("page_id", "url", "text")
    assert_rows(
        result_df,
        [
            (page["page_id"], page["url"], extract_article_text(page["html"]))
            for page in pages
        ],
    )


def extract_article_text(page: str) -> str:
    inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
