"""Extract the main text of web pages as the maximum-scoring contiguous token sequence.

Words score positive and tags negative, so the maximum subarray is the region with dense text and
little layout markup (Pasternack and Roth, 2009). The weight of each token kind is learned from
labelled pages by counting in Spark how often it occurs inside the main text.
"""

import html
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import per_text, sanitize_text, with_struct_fields
from tillhouse.llm.html_tokens import BOILERPLATE, INLINE, PROSE, Token, tokenize
from tillhouse.llm.texts import slice_by_bytes

# A token is inside or outside the page's highest-ranked landmark, or unmarked if there is none.
INSIDE, OUTSIDE, UNMARKED = ZONES = ("inside", "outside", "unmarked")

_WORD_KINDS = ("text", "link")
_LAYOUT = "layout"

# Prior probability that a token of each kind is part of the main text.
_PRIOR_PROBABILITIES = {
    "text": 0.9,
    "link": 0.05,
    **dict.fromkeys(INLINE | PROSE, 0.99),
    "a": 0.97,
    BOILERPLATE: 0.7,
    _LAYOUT: 0.3,
}

# Smoothing pseudocount: each prior carries the weight of this many labelled tokens.
_PRIOR_TOKENS = 20

# Maximum tag penalty: a tag that is never main text offsets this many words that always are.
_TAG_COST = 10.0

Weights = Mapping[tuple[str, str], float]


def label_articles(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Auto-label pages that have exactly one ``article`` element, treating it as the main text.

    Returns ``html`` and the code point offsets of the main text, ``main_start`` and ``main_stop``.
    Manually labelled pages can use the same schema.
    """
    page = F.col("html")
    open_tag_pattern = F.lit(r"(?i)<article[\s>]")
    return (
        pages.select(sanitize_text(html_column).alias("html"))
        .filter(F.regexp_count(page, open_tag_pattern) == 1)
        .withColumn("main_start", F.length(F.split(page, open_tag_pattern, 2)[0]))
        .withColumn("main_stop", F.length(F.split(page, r"(?i)</article\s*>", 2)[0]))
    )


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit a weight for each zone and token kind from the output of ``label_articles``.

    A word scores its probability of being main text, and a tag is penalized in proportion to its
    probability of not being main text. Each page is also counted as if it had no landmarks, to
    train the weights for pages without them. Unseen kinds fall back to their prior.
    """
    pages = labelled_pages.select(
        sanitize_text("html").alias("html"), "main_start", "main_stop"
    ).dropna()
    counts = (
        pages.mapInArrow(
            _count_tokens, "zone string, kind string, is_main boolean, n bigint"
        )
        .groupBy("zone", "kind", "is_main")
        .agg(F.sum("n"))
    )
    return weights_from_counts({tuple(key): n for *key, n in counts.collect()})


def weights_from_counts(counts: Mapping[tuple[str, str, bool], int]) -> Weights:
    """Compute smoothed weights from token counts keyed by ``(zone, kind, is_main)``."""

    def compute_weight(zone: str, kind: str) -> float:
        prior = {INSIDE: 0.999, OUTSIDE: 0.001, UNMARKED: _PRIOR_PROBABILITIES[kind]}[
            zone
        ]
        n_main = counts.get((zone, kind, True), 0)
        n_other = counts.get((zone, kind, False), 0)
        probability = (n_main + _PRIOR_TOKENS * prior) / (
            n_main + n_other + _PRIOR_TOKENS
        )
        return probability if kind in _WORD_KINDS else -_TAG_COST * (1 - probability)

    return {
        (zone, kind): compute_weight(zone, kind)
        for zone in ZONES
        for kind in _PRIOR_PROBABILITIES
    }


def extract_main_text(
    pages: DataFrame, weights: Weights, html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined by one space.
    Menus, adverts, forms and comments are dropped even inside the selected region. Ties go to the
    first region. Rows are processed independently, without a shuffle. A page that is null, empty
    or has no words yields an empty string.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, weights) for page in batch.to_pylist()], pa.string()
        )

    extracted = with_struct_fields(
        pages, F.struct(per_text(extract_batch, "string", html_column).alias("text"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(page: str, weights: Weights) -> str:
    """Return the text of the page's maximum-scoring region."""
    tokens = list(tokenize(page))
    region = find_max_subarray(
        [weights[zone, kind] * n for zone, kind, n in _extract_features(tokens)]
    )
    fragments = (
        html.unescape(token.text) if token.text else "" if token.name in INLINE else " "
        for token in tokens[region]
    )
    return " ".join("".join(fragments).split())


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the contiguous slice with the largest positive sum, using Kadane's algorithm."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = stop, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, stop)
            best_sum = running_sum
    return best_slice


def _extract_features(tokens: list[Token]) -> Iterator[tuple[str, str, int]]:
    """Yield each token's zone, kind and word count (1 for a tag)."""
    text_tokens = (token for token in tokens if token.text and not token.text.isspace())
    max_landmark = max((token.landmark for token in text_tokens), default=0)
    for _, name, text, landmark in tokens:
        zone = (
            UNMARKED
            if not max_landmark
            else INSIDE if landmark >= max_landmark else OUTSIDE
        )
        if text:
            yield zone, name, len(text.split())
        else:
            yield zone, (
                name
                if name in _PRIOR_PROBABILITIES and name not in _WORD_KINDS
                else _LAYOUT
            ), 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for row_slice in slice_by_bytes(batch["html"]):
            for page, start, stop in zip(*batch[row_slice].to_pydict().values()):
                tokens = list(tokenize(page))
                for token, (zone, kind, n) in zip(tokens, _extract_features(tokens)):
                    for zone_key in {zone, UNMARKED}:
                        counts[zone_key, kind, start < token.offset < stop] += n
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, ["zone", "kind", "is_main", "n"])
