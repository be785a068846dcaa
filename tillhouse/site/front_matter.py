"""Front matter parsing and page metadata extraction.

The column functions read the ``matter`` struct that ``split_front_matter`` adds.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_instant
from tillhouse.functions.text import empty_to_null, trim
from tillhouse.site.matter_fields import toml_fields, yaml_fields
from tillhouse.site.slugs import (
    last_segment,
    resolve_relative_path,
    slug_characters,
    slugify,
)

_YAML_FENCE, _TOML_FENCE = "---", "+++"

# Sources of each page timestamp, in priority order: front matter fields, then file columns.
DATE_SOURCES = {
    "created": (["created", "date"], ["created_at"]),
    "modified": (
        ["modified", "lastmod", "updated", "last-modified", "created", "date"],
        ["committed_at", "modified_at"],
    ),
    "published": (["published", "publishDate", "date"], []),
}


def split_front_matter(files: DataFrame, allow_toml: bool = False) -> DataFrame:
    """Replace ``content`` with ``body`` and the parsed ``matter`` struct.

    Front matter is YAML between ``---`` lines or, with ``allow_toml``, TOML between ``+++`` lines.
    ``matter.status`` is ``ok``, ``missing`` or ``invalid``; valid blocks also have a ``language``.
    ``matter.scalars`` holds the string value of each scalar field, and ``matter.lists`` holds the
    scalar items of each non-scalar field.
    """
    fences = "|".join(
        map(re.escape, [_YAML_FENCE, _TOML_FENCE] if allow_toml else [_YAML_FENCE])
    )
    content = F.replace(F.coalesce("content", F.lit("")), F.lit("\r\n"), F.lit("\n"))
    block = F.regexp_extract(content, rf"(?s)\A({fences})\n.*?(?<=\n)\1(?:\n|\z)", 0)
    body = F.substr(content, F.length(block) + 1)
    return files.withColumns({"matter": _parse_front_matter(block), "body": body}).drop(
        "content"
    )


def _parse_front_matter(block: Column) -> Column:
    """Parse front matter in an Arrow UDF, since Spark has no YAML or TOML parser.

    Only the front matter block is sent to Python, never the page body.
    """
    parsers_by_fence = {
        _YAML_FENCE: ("yaml", yaml_fields),
        _TOML_FENCE: ("toml", toml_fields),
    }

    def parse_block(text: str) -> tuple:
        if not text:
            return "missing", None, {}, {}
        fence, _, rest = text.partition("\n")
        language, parse_fields = parsers_by_fence[fence]
        fields = parse_fields(rest[: rest.rindex(fence)])
        if fields is None:
            return "invalid", None, {}, {}
        scalars = {
            name: value for name, value in fields.items() if isinstance(value, str)
        }
        return (
            "ok",
            language,
            scalars,
            {name: fields[name] for name in fields.keys() - scalars},
        )

    map_fields_ddl = "scalars: map<string,string>, lists: map<string,array<string>>"

    @F.arrow_udf(f"struct<status: string, language: string, {map_fields_ddl}>")
    def parse(blocks: pa.Array) -> pa.Array:
        str_type = pa.string()
        map_fields = {
            "scalars": pa.map_(str_type, str_type),
            "lists": pa.map_(str_type, pa.list_(str_type)),
        }
        matter_type = pa.struct(
            {"status": str_type, "language": str_type, **map_fields}
        )
        return pa.array(map(parse_block, blocks.to_pylist()), matter_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the result.
    return parse.asNondeterministic()(block)


def scalar(name: str) -> Column:
    """Return a field's string value, or null if it is missing, null, a list or a mapping."""
    return F.col("matter.scalars")[name]


def field_equals(name: str, value: str = "true") -> Column:
    """Check whether a field's string value is exactly ``value``, quoted or not."""
    return scalar(name).eqNullSafe(value)


def items(*names: str) -> Column:
    """Return the items of the first field present, splitting a scalar value on commas."""
    candidates = [
        candidate
        for name in names
        for candidate in (
            F.col("matter.lists")[name],
            F.transform(F.split(scalar(name), ","), trim),
        )
    ]
    return F.coalesce(*candidates, F.array())


def title() -> Column:
    """Return the front matter title, falling back to the file name."""
    file_stem = F.regexp_replace(last_segment(F.col("path")), r"\.md\z", "")
    return F.coalesce(empty_to_null(scalar("title")), file_stem)


def description() -> Column:
    """Return the front matter description, or null if it is empty."""
    return empty_to_null(scalar("description"))


def tags() -> Column:
    """Return the slugified, deduplicated tags in their original order."""
    tag_slugs = F.transform(items("tags", "tag"), slug_characters)
    return F.array_distinct(F.array_remove(tag_slugs, ""))


def aliases() -> Column:
    """Return the page's aliases and permalink, resolving relative paths against its folder."""
    raw_aliases = F.array_remove(items("aliases", "alias"), "")
    alias_slugs = F.transform(
        raw_aliases, lambda alias: slugify(F.concat(alias, F.lit(".md")))
    )
    all_aliases = F.array_compact(
        F.array_append(alias_slugs, empty_to_null(scalar("permalink")))
    )

    def resolve_alias(alias: Column) -> Column:
        is_relative = alias.startswith("./") | alias.startswith("../")
        return F.when(
            is_relative, resolve_relative_path(F.col("slug"), alias)
        ).otherwise(alias)

    return F.array_distinct(F.transform(all_aliases, resolve_alias))


def page_time(kind: str) -> Column:
    """Return the first non-null, parseable timestamp from ``DATE_SOURCES[kind]``."""
    fields, fallback_columns = DATE_SOURCES[kind]
    timestamps = F.array_compact(
        F.transform(F.array(*map(scalar, fields)), parse_instant)
    )
    return F.coalesce(F.get(timestamps, 0), *fallback_columns).alias(kind)
