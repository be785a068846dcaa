"""Regex-based extraction of text, links, tags and headings from a page's Markdown body."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import SPACE, collapse_space, matches, trim

WORDS_PER_MINUTE = 200
SUMMARY_LENGTH = 150
MAX_SUMMARY_LENGTH = 300

COMMENT = r"(?s)%%.*?%%"
FENCED_CODE = r"(?dms:^```.*?(?:\n```[^\n]*|\z))"
CODE_SPAN = r"`[^`\n]*+`"
MEDIA_EXTENSION = r"\.(?:png|jpg|svg|pdf)"
URL_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:"

WIKI_TARGET = r"[^\[\]|\n]++"
LABEL = r"[^\[\]\n]*+"
_URL = rf"[^\[\](){SPACE}]++"
_LINK = rf"(?:\[\[{WIKI_TARGET}(?:\|{LABEL})?\]\]|\[{LABEL}\]\({_URL}\))"
_LINK_TARGET = rf"!?(?:\[\[({WIKI_TARGET})(?:\|{LABEL})?\]\]|\[{LABEL}\]\(({_URL})\))"
_LINK_TEXT = (
    rf"(?=[!\[])(?:!{_LINK}|\[\[({WIKI_TARGET})\]\]|\[\[{WIKI_TARGET}\|({LABEL})\]\]"
    rf"|\[({LABEL})\]\({_URL}\))"
)
_TAG_SEGMENT = r"[\p{L}\p{M}0-9_-]++"
_INLINE_TAG = rf"#(?<![^ \n]#)({_TAG_SEGMENT}(?:/{_TAG_SEGMENT})*+)"


def _remove_patterns(text: Column, *patterns: str) -> Column:
    for pattern in patterns:
        text = F.regexp_replace(text, pattern, "")
    return text


def strip_comments(body: Column) -> Column:
    return _remove_patterns(body, COMMENT)


def prose(body: Column) -> Column:
    """Strip comments and code so that their contents are not parsed as links or tags."""
    return _remove_patterns(body, COMMENT, FENCED_CODE, CODE_SPAN)


def extract_plain_text(body: Column) -> Column:
    """Convert Markdown to single-line plain text, keeping link labels and code without fences."""
    without_fences = _remove_patterns(body, COMMENT, r"(?dm)^```.*\n?")
    with_link_labels = F.regexp_replace(without_fences, _LINK_TEXT, "$1$2$3")
    return collapse_space(
        _remove_patterns(with_link_labels, r"(?dm)^(?:#{1,6}|>|-) |[*`]")
    )


def count_words(text: Column) -> Column:
    """Count the words in text produced by ``extract_plain_text``."""
    space_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return F.when(text == "", 0).otherwise(space_count + 1).cast("bigint")


def estimate_reading_minutes(words: Column) -> Column:
    """Estimate the reading time in minutes from a word count, rounding up."""
    return F.ceil(words / WORDS_PER_MINUTE)


def extract_summary(text: Column) -> Column:
    """Return the leading sentences of ``extract_plain_text`` output that fit ``SUMMARY_LENGTH``.

    The first sentence is always included, truncated if it exceeds ``MAX_SUMMARY_LENGTH``.
    """

    def make_state(summary: Column, is_open: bool) -> Column:
        return F.struct(summary.alias("text"), F.lit(is_open).alias("open"))

    def append_sentence(acc: Column, fragment: Column) -> Column:
        summary = acc["text"]
        sentence = F.when(fragment.endswith("."), fragment).otherwise(
            F.concat(fragment, F.lit("."))
        )
        candidate = F.concat_ws(" ", summary, sentence)
        return (
            F.when(~acc["open"], acc)
            .when(fragment == "", make_state(summary, False))
            .when(summary == "", make_state(sentence, True))
            .when(F.length(candidate) <= SUMMARY_LENGTH, make_state(candidate, True))
            .otherwise(make_state(summary, False))
        )

    def truncate(acc: Column) -> Column:
        summary = acc["text"]
        truncated = F.concat(summary.substr(1, MAX_SUMMARY_LENGTH), F.lit("..."))
        return F.when(F.length(summary) > MAX_SUMMARY_LENGTH, truncated).otherwise(
            summary
        )

    return F.aggregate(
        F.split(text, r"\. "), make_state(F.lit(""), True), append_sentence, truncate
    )


def links(body: Column) -> Column:
    """Extract the ``target`` and ``kind`` of each wikilink and Markdown link, in document order.

    An embedded page, ``![[page]]``, is an internal link; any other link after ``!`` is media.
    """

    def with_target(link: Column) -> Column:
        target = F.regexp_replace(link, _LINK_TARGET, "$1$2")
        return F.struct(link.alias("text"), target.alias("target"))

    def with_kind(link: Column) -> Column:
        text, target = link["text"], link["target"]
        is_embedded_page = text.startswith("![[") & ~target.rlike(
            rf"{MEDIA_EXTENSION}\z"
        )
        kind = (
            F.when(text.startswith("!") & ~is_embedded_page, "media")
            .when(target.startswith("#"), "anchor")
            .when(target.rlike(URL_SCHEME), "external")
            .otherwise("internal")
        )
        return F.struct(target.alias("target"), kind.alias("kind"))

    raw_links = F.regexp_extract_all(prose(body), F.lit(f"!?{_LINK}"), 0)
    return F.transform(F.transform(raw_links, with_target), with_kind)


def extract_internal_targets(body: Column) -> Column:
    """Extract the distinct internal link targets, without resolving them."""
    internal_links = F.filter(links(body), lambda link: link["kind"] == "internal")
    return F.array_distinct(internal_links["target"])


def extract_inline_tags(body: Column) -> Column:
    """Extract the distinct inline ``#tags``, excluding numeric ones such as ``#12``."""
    candidates = F.regexp_extract_all(prose(body), F.lit(_INLINE_TAG), 1)
    return F.filter(F.array_distinct(candidates), lambda tag: ~matches(tag, "[0-9/]+"))


def extract_heading_lines(body: Column, max_depth: int) -> Column:
    """Extract heading lines up to level ``max_depth``, ignoring comments and fenced code."""
    text = _remove_patterns(body, COMMENT, FENCED_CODE)
    return F.regexp_extract_all(text, F.lit(rf"(?dm)^#{{1,{max_depth}}} .*"), 0)


def heading_level(text: Column) -> Column:
    """Return the level of the heading at the start of ``text``, or 0 if there is none."""
    return F.length(F.regexp_extract(text, r"\A(#{1,6}) ", 1))


def extract_heading_text(text: Column) -> Column:
    """Extract the heading at the start of ``text``, without its formatting markers."""
    return trim(
        _remove_patterns(F.regexp_extract(text, r"\A#{1,6} ([^\n]*)", 1), "[*`]")
    )


def anchor(heading: Column) -> Column:
    """Convert a heading to a lowercase URL fragment, replacing spaces with hyphens."""
    sanitized = _remove_patterns(F.lower(heading), r"[^\p{L}\p{M}\p{Nd} _-]")
    return F.replace(sanitized, F.lit(" "), F.lit("-"))


def disambiguate_anchors(anchors: Column) -> Column:
    """Append the first unused suffix (-1, -2, ...) to each duplicate anchor within a page."""

    @F.arrow_udf("array<string>")
    def suffix_duplicates(batch: pa.Array) -> pa.Array:
        def make_unique(page_anchors: list[str]) -> list[str]:
            last_suffix: dict[str, int] = {}
            for base in page_anchors:
                name = base
                while name in last_suffix:
                    last_suffix[base] += 1
                    name = f"{base}-{last_suffix[base]}"
                last_suffix[name] = 0
            return list(last_suffix)

        return pa.array(map(make_unique, batch.to_pylist()), pa.list_(pa.string()))

    return suffix_duplicates.asNondeterministic()(anchors)
