"""Generate, resolve and deduplicate slugs, the URL paths that identify the site's files."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import SPACE
from tillhouse.scratch import materialize

DEFAULT_IGNORE = ("private", "templates", "**/.*")

# Patterns for URL-unsafe characters, mapped to their replacements in a slug.
SLUG_REPLACEMENTS = {SPACE: "-", "&": "-and-", "%": "-percent", "[?#]": ""}

_GLOB_TO_REGEX = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}


def slug_characters(text: Column) -> Column:
    """Replace URL-unsafe characters according to ``SLUG_REPLACEMENTS``."""
    for pattern, replacement in SLUG_REPLACEMENTS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text


def slugify(path: Column) -> Column:
    """Convert a path to a slug, preserving case and accents.

    Strips ``.md`` and ``.html`` extensions and normalizes ``_index`` to ``index``.
    """
    stripped_path = F.regexp_replace(path, r"\A/|(?:\.md|\.html)?/?\z", "")
    return F.regexp_replace(
        slug_characters(stripped_path), r"(?<![^/])_index\z", "index"
    )


def simplify_slug(slug: Column) -> Column:
    """Return the slug as used in links, shortening an index page to its folder path."""
    return F.regexp_replace(slug, r"(?:\A|/)index\z", "/")


def last_segment(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent(path: Column) -> Column:
    """Return a path's parent folder, or an empty string at the root."""
    return F.left(path, F.length(path) - F.length(last_segment(path)) - 1)


def prefixes(path: Column) -> Column:
    """Return all path prefixes, e.g. ``a``, ``a/b`` and ``a/b/c`` for ``a/b/c``."""
    segments = F.split(path, "/")
    return F.transform(
        segments, lambda _, i: F.array_join(F.slice(segments, 1, i + 1), "/")
    )


def folder_segments(slug: Column, levels_up: Column | int = 0) -> Column:
    """Return a slug's folder segments after ascending ``levels_up``, stopping at the root."""
    return _drop_last(F.split(slug, "/"), F.lit(levels_up) + 1)


def resolve_relative_path(slug: Column, relative_path: Column) -> Column:
    """Resolve a relative path against a slug's folder, without going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", _drop_last(acc, F.lit(1)))
            .when(segment.isin("", "."), acc)
            .otherwise(F.array_append(acc, segment))
        )

    base_segments = folder_segments(slug).cast("array<string>")
    return F.array_join(
        F.aggregate(F.split(relative_path, "/"), base_segments, apply_segment), "/"
    )


def _drop_last(items: Column, n: Column) -> Column:
    return F.slice(items, 1, F.greatest(F.size(items) - n, F.lit(0)))


def is_ignored(path: Column, patterns: Sequence[str]) -> Column:
    """Check whether any glob pattern matches the path or one of its ancestor folders."""
    if not patterns:
        return F.lit(False)

    def glob_to_regex(glob: str) -> str:
        parts = re.split(r"(\*\*/?|[*?])", glob)
        return "".join(_GLOB_TO_REGEX.get(part) or re.escape(part) for part in parts)

    return path.rlike(rf"(?s)\A(?:{'|'.join(map(glob_to_regex, patterns))})(?:/|\z)")


def with_slugs(
    files: DataFrame, ignore_patterns: Sequence[str] = DEFAULT_IGNORE
) -> DataFrame:
    """Filter out ignored files and add a ``slug`` column."""
    path = F.col("path")
    return files.filter(~is_ignored(path, ignore_patterns)).withColumn(
        "slug", slugify(path)
    )


def is_page() -> Column:
    return F.col("path").endswith(".md")


def build_slug_table(files: DataFrame) -> DataFrame:
    """Return one row per slug, resolving collisions to the lexicographically greatest path."""
    return (
        files.groupBy("slug")
        .agg(F.max("path").alias("path"), F.count("*").alias("files"))
        .withColumn("is_page", is_page())
    )


def deduplicate_pages_by_slug(files: DataFrame) -> DataFrame:
    """Return the Markdown files that have the greatest path among all files with their slug.

    Slug collisions are rare, so joining only the duplicate slugs avoids shuffling file contents.
    """
    duplicate_slugs = (
        build_slug_table(files)
        .filter("files > 1")
        .select("slug", F.col("path").alias("_owner"))
    )
    return (
        files.filter(is_page())
        .join(materialize(duplicate_slugs), "slug", "left")
        .filter(F.col("path") == F.coalesce("_owner", "path"))
        .drop("_owner")
    )
