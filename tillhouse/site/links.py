"""Link resolution, broken link detection and backlinks.

Many links point to a few hub pages, which skews the join keys. Lookup tables are materialized
before each join so Spark can broadcast them based on actual size or split the skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import empty_to_null
from tillhouse.operators.columns import compute_once, union_by_name
from tillhouse.scratch import materialize
from tillhouse.site import front_matter, markdown
from tillhouse.site.pages import link_targets, filter_published
from tillhouse.site.slugs import (
    folder_segments,
    last_segment,
    build_slug_table,
    slugify,
)

RESOLUTION_STRATEGIES = ("absolute", "relative", "shortest")


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per link, including duplicates, numbered per page in order of appearance."""
    links = pages.select(
        "slug", F.posexplode(markdown.links(F.col("body"))).alias("index", "link")
    )
    return links.select(
        "slug", (F.col("index") + 1).alias("pos"), "link.target", "link.kind"
    )


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes as UTF-8, preserving plus signs. Malformed input is returned as is."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    # The decoder inserts replacement characters for invalid UTF-8 bytes instead of failing.
    expected_replacements = F.regexp_count(text, F.lit("(?i)�|%EF%BF%BD"))
    is_valid = ~text.rlike(r"%(?!\p{XDigit}{2})") & (
        F.regexp_count(decoded, F.lit("�")) == expected_replacements
    )
    return F.when(text.contains("%") & is_valid, decoded).otherwise(text)


def build_unique_name_lookup(files: DataFrame) -> DataFrame:
    """Materialize a lookup from file name to slug for names that occur in exactly one slug."""
    return materialize(
        files.groupBy(last_segment(F.col("slug")).alias("name"))
        .agg(F.min("slug").alias("only_slug"), F.max("slug").alias("other"))
        .filter("only_slug = other")
        .drop("other")
    )


def with_link_names(links: DataFrame) -> DataFrame:
    """Add ``name``, the normalized ``target``, and ``_up``, its number of ``..`` segments."""
    path = percent_decode(F.substring_index("target", "#", 1))
    segments = F.col("_segments")
    clean_path = F.array_join(
        F.filter(segments, lambda segment: ~segment.isin("", ".", "..")), "/"
    )
    return compute_once(
        compute_once(
            links, _segments=F.split(F.regexp_replace(path, r"/\z", "/index"), "/")
        ),
        name=F.coalesce(empty_to_null(slugify(clean_path)), F.lit("index")),
        _up=F.size(segments) - F.size(F.array_remove(segments, "..")),
    )


def resolve_links(links: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Add the resolved slug for each strategy to rows with ``slug`` and ``target`` columns.

    ``absolute_slug`` is resolved from the root and ``relative_slug`` from the page's folder.
    ``shortest_slug`` also accepts bare file names from ``build_unique_name_lookup``.
    """
    name, parent_levels = F.col("name"), F.col("_up")
    named_links = with_link_names(links)
    return named_links.join(name_lookup, "name", "left").select(
        *links.columns,
        name.alias("absolute_slug"),
        F.concat_ws("/", folder_segments(F.col("slug"), parent_levels), name).alias(
            "relative_slug"
        ),
        F.coalesce(F.when(parent_levels == 0, F.col("only_slug")), name).alias(
            "shortest_slug"
        ),
    )


def link_destinations(
    pages: DataFrame, name_lookup: DataFrame, strategy: str = "shortest"
) -> DataFrame:
    """Resolve ``targets`` to ``src`` and ``dst`` pairs. Equivalent targets produce duplicates."""
    links = pages.select("slug", F.explode("targets").alias("target"))
    return (
        resolve_links(links, name_lookup)
        .select("slug", f"{strategy}_slug")
        .toDF("src", "dst")
    )


def build_link_edges(
    pages: DataFrame, files: DataFrame, strategy: str = "shortest"
) -> DataFrame:
    """Return distinct edges among materialized ``pages`` with ``slug`` and ``targets`` columns."""
    return (
        link_destinations(pages, build_unique_name_lookup(files), strategy)
        .distinct()
        .join(pages.select(F.col("slug").alias("dst")), "dst", "left_semi")
        .select("src", "dst")
    )


def compute_backlinks(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the backlinks among published pages, with each target page's backlink count."""
    published = materialize(
        filter_published(pages).select("slug", "title", link_targets())
    )
    edges = materialize(build_link_edges(published, files).toDF("source_slug", "slug"))
    counts = materialize(edges.groupBy("slug").agg(F.count("*").alias("backlinks")))
    titles = published.select("slug", "title").toDF("source_slug", "source_title")
    return (
        edges.join(titles, "source_slug")
        .join(counts, "slug")
        .select("slug", "source_slug", "source_title", "backlinks")
    )


def find_broken_links(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Find links on published pages that do not resolve to a published page, asset or alias."""
    aliases = front_matter.aliases().alias("aliases")
    all_pages = materialize(pages.select("slug", "draft", aliases, link_targets()))
    published = filter_published(all_pages)
    is_valid = F.lit(True).alias("works")
    known_targets = union_by_name(
        [
            all_pages.select("slug", (~F.col("draft")).alias("works")),
            build_slug_table(files).filter("NOT is_page").select("slug", is_valid),
            published.select(F.explode("aliases").alias("slug"), is_valid),
        ]
    )
    target_lookup = materialize(
        known_targets.groupBy("slug").agg(F.bool_or("works")).toDF("dst", "works")
    )
    cause = F.when(F.col("works").isNull(), "missing").otherwise("draft")
    return (
        link_destinations(published, build_unique_name_lookup(files))
        .distinct()
        .join(target_lookup, "dst", "left")
        .filter(~F.col("works").eqNullSafe(True))
        .select("src", "dst", cause)
        .toDF("slug", "target_slug", "cause")
    )


def build_alias_redirects(pages: DataFrame) -> DataFrame:
    """Return each published page's aliases, how many pages use each, and if it shadows a page."""
    published = materialize(
        filter_published(pages).select("slug", front_matter.aliases().alias("aliases"))
    )
    redirects = published.select(F.explode("aliases").alias("alias"), "slug")
    aliases_and_slugs = union_by_name(
        [redirects, published.select(F.col("slug").alias("alias"))]
    )
    conflicts = aliases_and_slugs.groupBy("alias").agg(
        F.count("slug").alias("claimants"),
        F.bool_or(F.col("slug").isNull()).alias("shadows_page"),
    )
    return redirects.join(materialize(conflicts.filter("claimants > 0")), "alias")
