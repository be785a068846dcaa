"""Expand ``![[page]]``, ``![[page#heading]]`` and ``![[page#^block]]`` embeds across the site.

A *fragment* is an embedded page, section or block. Source text is split into *segments*, each
holding a span of text and the embed that follows it. Every fragment is expanded once and reused
wherever it is referenced. There is no depth or size limit, and deep nesting takes few iterations.

Cycles are detected once, on the fragment graph: within a fragment, an embed is left unexpanded if
it leads back to that fragment. A page therefore expands each of its own embeds once, even if the
target embeds the page in turn. The only exception is a page that directly embeds itself in full.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.text import trim
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.graph import find_cyclic_edges
from tillhouse.scratch import materialize
from tillhouse.site import markdown
from tillhouse.site.links import resolve_links, build_unique_name_lookup
from tillhouse.site.markdown import (
    CODE_SPAN,
    FENCED_CODE,
    LABEL,
    MEDIA_EXTENSION,
    WIKI_TARGET,
)
from tillhouse.site.pages import filter_published

_EMBED = rf"!\[\[{WIKI_TARGET}(?<!{MEDIA_EXTENSION})(?:\|{LABEL})?\]\]"
_SEGMENT = (
    rf"\G(?!\z)((?:[^!`]++|{FENCED_CODE}|{CODE_SPAN}|(?!{_EMBED})[!`])*+)({_EMBED})?"
)
_LINE_OR_CODE = rf"(?>{FENCED_CODE}|[^\n]*+)"
_UP_TO_NEXT_HEADING = rf"\G(?!\z){_LINE_OR_CODE}(?:\n(?!#{{1,6}} ){_LINE_OR_CODE})*+\n?"
_BLOCK_SEPARATOR = r"\n{2,}+(?!\^)|\n(?=[-*] )"
_BLOCK_MARKER = r"\^[^^]*+\z"

_WHOLE_PAGE = ""
_COUNT_COLUMNS = ("expanded", "missing", "circular")


def expand_embeds(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return each published page's Markdown ``content`` with comments removed and embeds expanded.

    ``expanded``, ``missing`` and ``circular`` count embeds by outcome, including nested ones,
    and ``depth`` is the maximum nesting depth. Drafts are never embedded.
    """
    source = F.col("source")
    published = materialize(
        filter_published(pages)
        .select("slug", "title", markdown.strip_comments(F.col("body")).alias("source"))
        .withColumn("embeds", source.contains("![["))
    )
    name_lookup = build_unique_name_lookup(files)
    page_segments = materialize(
        _split_segments(published.filter("embeds").select("slug", source), name_lookup)
    )
    # Every fragment is part of a page, so page-level embeds already reference all required fragments.
    fragment_keys = materialize(page_segments.select("wants.*").dropna().distinct())
    fragments = materialize(
        _split_segments(_extract_fragments(published, fragment_keys), name_lookup)
    )

    is_self_embed = F.col("wants") == _build_fragment_key(
        F.col("slug"), F.lit(_WHOLE_PAGE)
    )
    substituted = _substitute_embeds(
        _skip_embeds(page_segments, is_self_embed, "circular"),
        _expand_fragments(fragments),
    )
    assembled = _assemble_pages(
        _skip_embeds(substituted, F.col("wants").isNotNull(), "missing")
    )
    unchanged = published.filter("NOT embeds").select("slug", source.alias("content"))
    return union_by_name([assembled, unchanged]).fillna(0)


def _split_segments(source_df: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Split each ``source`` into rows of ``text``, ``embed`` and target fragment key (``wants``)."""

    def extract_group(index: int, name: str) -> Column:
        matches = F.regexp_extract_all("source", F.lit(_SEGMENT), index)
        return F.when(F.col("source") == "", F.lit([""])).otherwise(matches).alias(name)

    keys = [name for name in source_df.columns if name != "source"]
    zipped = F.arrays_zip(extract_group(1, "text"), extract_group(2, "embed"))
    segments = (
        source_df.select(*keys, F.posexplode(zipped).alias("index", "piece"))
        .select(*keys, "index", "piece.*")
        .withColumn("target", F.regexp_extract("embed", rf"\[\[({WIKI_TARGET})", 1))
    )
    target = F.col("target")
    target_slug = F.when(target.startswith("#"), F.col("slug")).otherwise(
        F.col("shortest_slug")
    )
    raw_part = trim(F.regexp_extract(target, r"#([^#]*)\z", 1))
    part = F.when(raw_part.startswith("^"), raw_part).otherwise(
        markdown.anchor(raw_part)
    )
    target_key = F.when(target != "", _build_fragment_key(target_slug, part)).alias(
        "wants"
    )
    zero_counts = [F.lit(0).cast("bigint").alias(name) for name in _COUNT_COLUMNS]
    return resolve_links(segments, name_lookup).select(
        *keys,
        "index",
        "text",
        "embed",
        target_key,
        *zero_counts,
        F.lit(0).alias("depth"),
    )


def _build_fragment_key(slug: Column, part: Column) -> Column:
    return F.struct(slug.alias("slug"), part.alias("part"))


def _extract_fragments(pages: DataFrame, fragment_keys: DataFrame) -> DataFrame:
    """Return the ``source`` of each requested ``part`` that exists, splitting each page once."""
    part = F.col("part")

    def filter_referenced_pages(condition: Column) -> DataFrame:
        return pages.join(fragment_keys.filter(condition), "slug", "left_semi")

    is_page = part == _WHOLE_PAGE
    is_block = part.startswith("^")
    titled_source = F.concat(F.lit("# "), "title", F.lit("\n\n"), "source")
    candidate_dfs = [
        filter_referenced_pages(is_page).select(
            "slug", F.lit(_WHOLE_PAGE).alias("part"), titled_source.alias("text")
        ),
        _extract_blocks(filter_referenced_pages(is_block)),
        _extract_sections(filter_referenced_pages(~is_page & ~is_block)),
    ]
    return (
        union_by_name(candidate_dfs)
        .join(fragment_keys, ["slug", "part"], "left_semi")
        .groupBy("slug", "part")
        .agg(trim(_concat_ordered("index", F.col("text"))).alias("source"))
    )


def _extract_blocks(pages: DataFrame) -> DataFrame:
    """Return the first paragraph or list item ending in each ``^marker``, without the marker."""
    blocks = F.split(F.regexp_replace("source", FENCED_CODE, ""), _BLOCK_SEPARATOR)
    block = trim(F.col("block"))
    return (
        pages.select("slug", F.posexplode(blocks).alias("index", "block"))
        .filter(block.contains("^"))
        .groupBy("slug", F.regexp_extract(block, _BLOCK_MARKER, 0).alias("part"))
        .agg(
            F.min_by(F.regexp_replace(block, _BLOCK_MARKER, ""), "index").alias("text")
        )
    )


def _extract_sections(pages: DataFrame) -> DataFrame:
    """Split pages at headings and return one row per chunk and enclosing section.

    A section is keyed by its heading's anchor and ends at the next heading of equal or higher rank.
    """
    chunks = F.regexp_extract_all("source", F.lit(_UP_TO_NEXT_HEADING), 0)
    heading_chunks = F.filter(chunks, lambda text: markdown.heading_level(text) > 0)
    anchors = F.transform(
        "text", lambda text: markdown.anchor(markdown.extract_heading_text(text))
    )
    running_window = Window.partitionBy("slug").orderBy("index")
    enclosing_anchors = [
        F.last(F.when(F.col("level") <= level, F.col("anchor")), ignorenulls=True).over(
            running_window
        )
        for level in range(1, 7)
    ]
    return (
        pages.select("slug", heading_chunks.alias("text"))
        .withColumn("anchor", markdown.disambiguate_anchors(anchors))
        .select(
            "slug",
            F.posexplode(F.arrays_zip("text", "anchor")).alias("index", "stretch"),
        )
        .select("slug", "index", "stretch.*")
        .withColumn("level", markdown.heading_level(F.col("text")))
        .withColumn("parts", F.array(*enclosing_anchors))
        .withColumn("part", F.explode(F.array_distinct("parts")))
        .select("slug", "part", "index", "text")
    )


def _concat_ordered(order_by: str, text: Column) -> Column:
    """Concatenate a group's text, sorted by ``order_by``. Each group belongs to a single page."""
    sorted_texts = F.sort_array(F.collect_list(F.struct(order_by, text.alias("text"))))
    return F.array_join(sorted_texts["text"], "")


def _expand_fragments(segments: DataFrame) -> DataFrame:
    """Return each fragment's expanded ``content`` and counts, with ``wants`` as the join key.

    Each iteration inlines the fragments with at most one unresolved embed. This never increases a
    fragment's unresolved embed count and halves every chain, so the iteration count is logarithmic
    in the number of expansions (tree contraction: Miller and Reif, 1985).
    """
    target_key = F.col("wants")
    first_segments = segments.filter("index = 0")
    fragment_key = _build_fragment_key(F.col("slug"), F.col("part"))
    edges = segments.filter(target_key.isNotNull()).select(
        fragment_key.alias("src"), target_key.alias("dst")
    )
    cyclic_edges = (
        find_cyclic_edges(edges.distinct())
        .toDF("name", "wants")
        .withColumn("circle", F.lit(True))
    )
    classified = (
        segments.withColumn("name", fragment_key)
        .join(
            first_segments.select(fragment_key, F.lit(True)).toDF("wants", "exists"),
            "wants",
            "left",
        )
        .join(cyclic_edges, ["name", "wants"], "left")
    )
    classified = _skip_embeds(
        classified, target_key.isNotNull() & F.col("exists").isNull(), "missing"
    )
    classified = _skip_embeds(classified, F.col("circle"), "circular")
    text = F.when(target_key.isNull(), F.concat("text", "embed")).otherwise(
        F.col("text")
    )
    segments = classified.withColumns({"text": text, "level": F.lit(0)})

    resolved_dfs, is_resolved = [], F.col("open") == 0
    while True:
        segments = materialize(_merge_resolved_segments(segments))
        resolved_dfs.append(segments.filter(is_resolved))
        pending = segments.filter(~is_resolved)
        if pending.isEmpty():
            expanded = union_by_name(resolved_dfs).select(
                "name", "text", *_COUNT_COLUMNS, "depth"
            )
            return expanded.withColumnsRenamed({"name": "wants", "text": "content"})
        segments = _splice_fragments(
            pending, union_by_name([*resolved_dfs, pending.filter("open = 1")])
        )


def _merge_resolved_segments(segments: DataFrame) -> DataFrame:
    """Merge a fragment's segments up to each unresolved (``open``) embed, at depth ``level``."""
    ordered_window = Window.partitionBy("name").orderBy("index")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    embed_count = F.count("wants")
    return (
        segments.withColumns(
            {
                "run": embed_count.over(preceding_window),
                "open": embed_count.over(full_window),
            }
        )
        .groupBy("name", "run", "open")
        .agg(
            _concat_ordered("index", F.col("text")).alias("text"),
            F.max("wants").alias("wants"),
            F.max_by("level", "index").alias("level"),
            *_aggregate_embed_stats(),
        )
        .withColumnRenamed("run", "index")
    )


def _splice_fragments(segments: DataFrame, fragments: DataFrame) -> DataFrame:
    """Resolve each embed that references one of ``fragments`` by inlining the target's segments."""
    fields = ["index", "text", "wants", "level", *_COUNT_COLUMNS, "depth"]
    inner = F.col("inner")
    child_level = F.col("level") + 1
    is_matched = inner.isNotNull()
    # Add the parent segment's text and counts to the first inlined segment only.
    is_first = zero_if_null(inner["index"]) == 0
    parent_counts = {name: F.col(name) for name in _COUNT_COLUMNS}
    parent_counts["expanded"] += is_matched.cast("int")
    merged_columns = {
        "index": 2 * F.col("index") + zero_if_null(inner["index"]),
        "text": F.concat_ws("", F.when(is_first, F.col("text")), inner["text"]),
        "wants": F.when(is_matched, inner["wants"]).otherwise(F.col("wants")),
        "level": F.coalesce(child_level + inner["level"], "level"),
        "depth": F.greatest(child_level + inner["depth"], "depth"),
        **{
            name: zero_if_null(F.when(is_first, parent_counts[name]))
            + zero_if_null(inner[name])
            for name in _COUNT_COLUMNS
        },
    }
    fragment_lookup = fragments.select("name", F.struct(*fields)).toDF("wants", "inner")
    joined = segments.join(fragment_lookup, "wants", "left")
    return joined.select(
        "name", *[value.alias(name) for name, value in merged_columns.items()]
    )


def _skip_embeds(
    segments: DataFrame, condition: Column, count_column: str
) -> DataFrame:
    """Leave embeds matching ``condition`` unexpanded and increment ``count_column`` for each."""
    condition = condition.eqNullSafe(True)
    return segments.withColumns(
        {
            count_column: F.col(count_column) + condition.cast("int"),
            "wants": F.when(~condition, F.col("wants")),
        }
    )


def _substitute_embeds(segments: DataFrame, fragments: DataFrame) -> DataFrame:
    """Replace embeds with their expanded fragments and add the fragments' counts."""
    inner = F.col("inner")
    fragment_lookup = fragments.select(
        "wants", F.struct("content", *_COUNT_COLUMNS, "depth").alias("inner")
    )
    increments = {name: inner[name] for name in _COUNT_COLUMNS} | {
        name: inner[name] + 1 for name in ("expanded", "depth")
    }
    return (
        segments.join(fragment_lookup, "wants", "left")
        .withColumns(
            {
                name: F.col(name) + zero_if_null(delta)
                for name, delta in increments.items()
            }
        )
        .withColumn("embed", F.coalesce(inner["content"], "embed"))
        .withColumn("wants", F.when(inner.isNull(), F.col("wants")))
        .drop("inner")
    )


def _assemble_pages(segments: DataFrame) -> DataFrame:
    content = _concat_ordered("index", F.concat("text", "embed"))
    return segments.groupBy("slug").agg(
        content.alias("content"), *_aggregate_embed_stats()
    )


def _aggregate_embed_stats() -> list[Column]:
    return [
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        F.max("depth").alias("depth"),
    ]
