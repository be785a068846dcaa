"""Read a content folder, parse its files into pages and extract page metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import empty_to_null
from tillhouse.operators.columns import (
    compute_once,
    repartition_if_small,
    union_by_name,
)
from tillhouse.site import front_matter, markdown
from tillhouse.site.slugs import deduplicate_pages_by_slug
from tillhouse.sources.files import (
    build_file_listing,
    read_all_batches,
    read_whole_files,
)
from tillhouse.sources.filesystem import FileEntry, Folder

PUBLISH_POLICIES = {"remove_drafts": "NOT draft", "explicit_publish": "publish"}


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read a content folder as one row per file, loading ``content`` for Markdown files only."""

    def read_batch(batch: list[FileEntry]) -> DataFrame:
        markdown_files = {
            entry for entry in batch if entry.path.endswith(".md") and entry.size_bytes
        }
        other_files = build_file_listing(
            spark, [entry for entry in batch if entry not in markdown_files]
        )
        return union_by_name(
            [read_whole_files(spark, folder, sorted(markdown_files)), other_files]
        )

    listing = build_file_listing(spark, Folder(spark, folder).files(recursive=True))
    null_timestamp = F.lit(None).cast("timestamp")
    return read_all_batches(listing, read_batch).select(
        "path",
        null_timestamp.alias("created_at"),
        F.col("mtime").alias("modified_at"),
        null_timestamp.alias("committed_at"),
        "content",
    )


def overlay_files(base: DataFrame, overlay: DataFrame) -> DataFrame:
    """Merge the files of two content folders. ``overlay`` takes precedence on duplicate paths."""
    return base.join(overlay.select("path"), "path", "left_anti").unionByName(overlay)


def parse_files(files: DataFrame, toml: bool = False) -> DataFrame:
    """Split each file into ``matter`` and ``body``, and add its title and publishing flags."""
    return front_matter.split_front_matter(files, toml).withColumns(
        {
            "title": front_matter.title(),
            "draft": front_matter.field_equals("draft"),
            "publish": front_matter.field_equals("publish"),
        }
    )


def parse_pages(files: DataFrame) -> DataFrame:
    """Deduplicate and parse pages, including drafts. ``files`` must have a ``slug`` column."""
    return parse_files(repartition_if_small(deduplicate_pages_by_slug(files), files))


def filter_published(pages: DataFrame, policy: str = "remove_drafts") -> DataFrame:
    """Return the pages published under ``policy``, a key of ``PUBLISH_POLICIES``."""
    return pages.filter(PUBLISH_POLICIES[policy])


def all_tags() -> Column:
    """Return a page's distinct front matter and inline tags."""
    return F.array_union(
        front_matter.tags(), markdown.extract_inline_tags(F.col("body"))
    ).alias("tags")


def link_targets() -> Column:
    """Return a page's distinct internal link targets, without resolving them."""
    return markdown.extract_internal_targets(F.col("body")).alias("targets")


def text() -> Column:
    """Return a page's body as plain text."""
    return markdown.extract_plain_text(F.col("body")).alias("text")


def description(plain_text: Column) -> Column:
    """Return the front matter description, falling back to the leading sentences."""
    return F.coalesce(
        front_matter.description(), markdown.extract_summary(plain_text)
    ).alias("description")


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Return each page's front matter metadata and parse status (ok, missing or invalid)."""
    return pages.select(
        "slug",
        F.col("matter.status").alias("front_matter"),
        "title",
        front_matter.description().alias("description"),
        front_matter.tags().alias("tags"),
        "draft",
        "publish",
    )


def extract_page_dates(pages: DataFrame) -> DataFrame:
    """Return each page's created, modified and published timestamps, where available."""
    return pages.select("slug", *map(front_matter.page_time, front_matter.DATE_SOURCES))


def list_pages_by_policy(
    pages: DataFrame, policies: Sequence[str] = tuple(PUBLISH_POLICIES)
) -> DataFrame:
    """Return one row per publishing policy and page that satisfies it."""
    matched_policies = F.array_compact(
        F.array(*[F.when(F.expr(PUBLISH_POLICIES[name]), name) for name in policies])
    )
    return pages.select(F.explode(matched_policies).alias("policy"), "slug", "title")


def extract_page_text(pages: DataFrame) -> DataFrame:
    """Return each page's plain text, word count and reading time in minutes."""
    return (
        pages.select("slug", text())
        .withColumn("words", markdown.count_words(F.col("text")))
        .withColumn("minutes", markdown.estimate_reading_minutes(F.col("words")))
    )


def build_page_summaries(pages: DataFrame) -> DataFrame:
    """Return each page's description and whether it comes from the front matter."""
    is_declared = front_matter.description().isNotNull()
    return pages.select("slug", description(text()), is_declared.alias("declared"))


def build_page_cards(pages: DataFrame, base_url: str) -> DataFrame:
    """Build each page's link preview metadata and CSS classes.

    Image paths without a URL scheme resolve against ``<base_url>/static``. Pages without an image
    fall back to their generated Open Graph image.
    """
    site_url = base_url.removesuffix("/")
    image = empty_to_null(
        F.coalesce(*map(front_matter.scalar, ["socialImage", "image", "cover"]))
    )
    image_url = (
        F.when(
            image.isNull(),
            F.concat(F.lit(f"{site_url}/"), "slug", F.lit("-og-image.webp")),
        )
        .when(image.rlike(markdown.URL_SCHEME), image)
        .otherwise(F.concat(F.lit(f"{site_url}/static/"), image))
    )
    card_description = F.coalesce(
        front_matter.scalar("socialDescription"), description(text())
    )
    return pages.select(
        "slug",
        F.coalesce("matter.language", "matter.status").alias("front_matter"),
        "title",
        "draft",
        card_description.alias("description"),
        image_url.alias("social_image"),
        front_matter.items("cssclasses", "cssclass").alias("cssclasses"),
    )


def extract_page_tags(pages: DataFrame) -> DataFrame:
    """Return one row per page and tag, flagged as declared in front matter, inline or both."""
    tags_by_source = {
        "declared": front_matter.tags(),
        "inline": markdown.extract_inline_tags(F.col("body")),
    }
    source_flags = [
        F.array_contains(name, F.col("tag")).alias(name) for name in tags_by_source
    ]
    return (
        pages.withColumns(tags_by_source)
        .withColumn("tag", F.explode(F.array_union(*tags_by_source)))
        .select("slug", "tag", *source_flags)
    )


def build_page_outlines(pages: DataFrame, max_depth: int = 3) -> DataFrame:
    """Build a table of contents for each page with at least two headings, unless it opts out."""
    toc_pages = pages.filter(~front_matter.field_equals("enableToc", "false"))
    lines, line = F.col("lines"), F.col("entry.lines")
    anchors = F.transform(
        lines, lambda heading: markdown.anchor(markdown.extract_heading_text(heading))
    )
    return (
        compute_once(
            toc_pages, lines=markdown.extract_heading_lines(F.col("body"), max_depth)
        )
        .filter(F.size(lines) > 1)
        .select(
            "slug",
            lines,
            F.array_min(F.transform(lines, markdown.heading_level)).alias("top_level"),
            markdown.disambiguate_anchors(anchors).alias("anchors"),
        )
        .select(
            "*", F.posexplode(F.arrays_zip(lines, "anchors")).alias("index", "entry")
        )
        .select(
            "slug",
            (F.col("index") + 1).alias("pos"),
            (markdown.heading_level(line) - F.col("top_level")).alias("depth"),
            markdown.extract_heading_text(line).alias("heading"),
            F.col("entry.anchors").alias("anchor"),
        )
    )
