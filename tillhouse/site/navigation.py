"""Navigation for published pages: tag and folder indexes, breadcrumbs, sidebar and recent pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import natural_sort_key
from tillhouse.operators.ordering import running_count, top_n, top_per_group
from tillhouse.scratch import materialize
from tillhouse.site.front_matter import page_time
from tillhouse.site.pages import all_tags, description, filter_published, text
from tillhouse.site.slugs import last_segment, parent, prefixes


def build_tag_index(pages: DataFrame, n: int = 10) -> DataFrame:
    """Return each tag's page count and ``n`` latest pages. Tag ``a/b`` also rolls up to ``a``."""
    expanded_tags = F.array_distinct(F.flatten(F.transform(all_tags(), prefixes)))
    page_tags = materialize(
        filter_published(pages).select(
            "slug", "title", page_time("modified"), expanded_tags.alias("tags")
        )
    ).withColumn("tag", F.explode("tags"))
    latest_pages = top_per_group(page_tags, ["tag"], [F.desc("modified"), "slug"], n)
    page_counts = page_tags.groupBy("tag").agg(F.count("*").alias("pages"))
    return latest_pages.join(page_counts, "tag").select(
        "tag", "pos", "slug", "title", "pages"
    )


def build_folder_index(pages: DataFrame) -> DataFrame:
    """List each folder's direct children, subfolders first, then by modification time descending.

    A subfolder uses its index page's timestamp, falling back to that of its latest direct child.
    """
    published = materialize(
        filter_published(pages).select("slug", page_time("modified"))
    )
    slug, modified, child, levels_up = map(
        F.col, ("slug", "modified", "child", "above")
    )
    is_index = last_segment(slug) == "index"

    index_modified = F.when(is_index & (levels_up == 1), modified)
    entry_modified = F.when(levels_up == F.when(is_index, 2).otherwise(1), modified)
    folders = (
        published.select(
            "*", F.posexplode(F.reverse(prefixes(slug))).alias("above", "child")
        )
        .filter(levels_up > 0)
        .groupBy(child, F.lit(True).alias("is_folder"))
        .agg(F.coalesce(F.max(index_modified), F.max(entry_modified)).alias("modified"))
    )
    children = (
        folders.union(published.filter(~is_index).select(slug, F.lit(False), modified))
        .withColumn("folder", parent(child))
        .filter(F.col("folder") != "")
    )
    sort_order = [F.desc("is_folder"), modified.desc_nulls_last(), child]
    ranked = running_count(children, ["folder"], sort_order, "pos")
    return ranked.select("folder", "pos", "child", "is_folder", "modified")


def build_breadcrumbs(pages: DataFrame, root_name: str = "Home") -> DataFrame:
    """Build each page's breadcrumbs, labeling folders with their index page's title, if any."""
    published = materialize(filter_published(pages).select("slug", "path", "title"))
    slug = F.col("slug")
    crumb = F.col("crumb")
    depth = F.col("depth")
    is_index = last_segment(slug) == "index"
    folder_titles = materialize(
        published.filter(slug.endswith("/index") & (F.col("title") != "index")).select(
            parent(slug).alias("crumb"), F.col("title").alias("folder_title")
        )
    )
    path_segment = F.get(F.split(F.regexp_replace("path", r"\A/", ""), "/"), depth - 1)
    folder_crumbs = (
        published.select("*", F.posexplode(prefixes(slug)).alias("above", "crumb"))
        .filter(crumb != slug)
        .join(folder_titles, "crumb", "left")
        .withColumn("depth", F.col("above") + 1)
        .select(
            slug, depth, crumb, F.coalesce("folder_title", path_segment).alias("name")
        )
    )
    # The root appears in every trail and has no folder title, so it is excluded from the join.
    root_crumbs = published.select(slug, F.lit(0), F.lit("/"), F.lit(root_name))
    page_crumbs = published.filter(~is_index).select(
        slug, F.size(F.split(slug, "/")), slug, "title"
    )
    return (
        folder_crumbs.union(root_crumbs)
        .union(page_crumbs)
        .withColumn("name", F.translate("name", "-", " "))
    )


def build_explorer_tree(pages: DataFrame) -> DataFrame:
    """Build the sidebar tree: each folder and page with its ``parent`` (``/`` at the top level).

    ``pos`` ranks siblings: folders first, then by name in natural sort order. Paths with a
    ``tags`` segment are excluded, since tags have their own index.
    """
    slug, crumb = F.col("slug"), F.col("crumb")
    nodes = (
        build_breadcrumbs(pages)
        .filter((F.col("depth") > 0) & ~F.array_contains(F.split(crumb, "/"), "tags"))
        .groupBy(crumb.alias("node"), "depth", (crumb != slug).alias("is_folder"))
        .agg(F.min("name").alias("name"), F.count("*").alias("pages"))
        .withColumn(
            "parent", F.when(F.col("depth") > 1, parent(F.col("node"))).otherwise("/")
        )
        .withColumn("sort_key", natural_sort_key(F.col("name")))
    )
    ranked = running_count(
        nodes, ["parent"], [F.desc("is_folder"), "sort_key", "node"], "pos"
    )
    return ranked.select("parent", "pos", "node", "name", "is_folder", "depth", "pages")


def get_recently_modified(df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most recently modified rows, ranked in ``pos`` with null timestamps last."""
    return top_n(df, [F.desc_nulls_last("modified"), "slug"], n)


def get_recent_pages(pages: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` latest pages as feed entries. Summaries are computed only for those rows."""
    published = filter_published(pages).select(
        "slug", "title", page_time("modified"), "matter", "body"
    )
    return get_recently_modified(published, n).select(
        "pos", "slug", "title", "modified", description(text())
    )
