"""Documentation site queries: pages, links, graph, navigation, search and build."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import repartition_if_small
from tillhouse.plans.site_build import build_site
from tillhouse.queries.inputs import output_folder
from tillhouse.site import links, navigation, pages, search
from tillhouse.site.graph import HOME_SLUG, SiteGraph
from tillhouse.site.slugs import (
    DEFAULT_IGNORE,
    deduplicate_pages_by_slug,
    build_slug_table,
    with_slugs,
)
from tillhouse.site.transclusion import expand_embeds
from tillhouse.sources.datasets import read_dataset


def _files(
    spark: SparkSession, data_dir: str, ignore: Sequence[str] = DEFAULT_IGNORE
) -> DataFrame:
    return with_slugs(read_dataset(spark, data_dir, "site_files"), ignore)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_pages(_files(spark, data_dir))


def _pages_and_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    files = _files(spark, data_dir)
    return pages.parse_pages(files), files


def _pages_and_notes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    datasets = (
        repartition_if_small(read_dataset(spark, data_dir, name))
        for name in ("site_files", "site_notes")
    )
    files = with_slugs(pages.overlay_files(*datasets))
    return pages.parse_files(deduplicate_pages_by_slug(files), toml=True), files


def _searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "site_searches")


def site_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ignore: Sequence[str] = DEFAULT_IGNORE,
) -> DataFrame:
    """Run a full build and return the content index read back from its JSON export."""
    files = read_dataset(spark, data_dir, "site_files")
    return build_site(
        spark, files, output_folder(spark, output), ignore
    ).content_index()


def site_incremental_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full build, apply the file change events and return the updated content index."""
    files = read_dataset(spark, data_dir, "site_files")
    site = build_site(spark, files, output_folder(spark, output))
    site.update(read_dataset(spark, data_dir, "site_changes"))
    return site.content_index()


def site_file_slugs(
    spark: SparkSession, data_dir: str, ignore: Sequence[str] = DEFAULT_IGNORE
) -> DataFrame:
    """Return each slug with its selected file and the number of files that map to it."""
    return build_slug_table(_files(spark, data_dir, ignore))


def site_page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's front matter into columns and flag it if missing or malformed."""
    return pages.extract_page_metadata(_pages(spark, data_dir))


def site_page_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's creation, modification and publication dates."""
    return pages.extract_page_dates(_pages(spark, data_dir))


def site_published_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages included under each publishing policy."""
    return pages.list_pages_by_policy(_pages(spark, data_dir))


def site_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's plain text, word count and reading time."""
    return pages.extract_page_text(_pages(spark, data_dir))


def site_page_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's declared description, falling back to its opening sentences."""
    return pages.build_page_summaries(_pages(spark, data_dir))


def site_page_cards(
    spark: SparkSession, data_dir: str, base_url: str = "https://docs.example"
) -> DataFrame:
    """Build link previews and CSS classes for pages and notes from YAML or TOML front matter."""
    parsed_pages, _ = _pages_and_notes(spark, data_dir)
    return pages.build_page_cards(parsed_pages, base_url)


def site_page_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's table of contents with unique anchors."""
    return pages.build_page_outlines(_pages(spark, data_dir))


def site_page_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tags from each page's front matter and body."""
    return pages.extract_page_tags(_pages(spark, data_dir))


def site_alias_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map aliases and permalinks to their redirect targets and flag conflicts."""
    return links.build_alias_redirects(_pages(spark, data_dir))


def site_transclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the embedded pages, sections and blocks in each published page."""
    return expand_embeds(*_pages_and_files(spark, data_dir))


def site_note_embeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``site_transclusion``, but include notes, whose embeds form chains, cycles and groups."""
    return expand_embeds(*_pages_and_notes(spark, data_dir))


def site_link_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's links and classify them as internal, external, anchor or media."""
    return links.extract_links(_pages(spark, data_dir))


def site_link_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each internal link using the absolute, relative and shortest strategies."""
    parsed_pages, files = _pages_and_files(spark, data_dir)
    targets = parsed_pages.select(
        "slug", F.explode(pages.link_targets()).alias("target")
    )
    return links.resolve_links(targets, links.build_unique_name_lookup(files))


def site_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links on published pages whose target is a draft or does not exist."""
    return links.find_broken_links(*_pages_and_files(spark, data_dir))


def site_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that link to each page."""
    return links.compute_backlinks(*_pages_and_files(spark, data_dir))


def site_link_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edge list as Parquet and return the page and tag nodes with their degrees."""
    graph = SiteGraph.build(*_pages_and_files(spark, data_dir))
    graph.edges.write.mode("overwrite").parquet(
        f"{output_folder(spark, output)}/link_edges"
    )
    return graph.nodes()


def site_local_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes and edges in each page's local graph."""
    return SiteGraph.build(*_pages_and_files(spark, data_dir)).local_graphs()


def site_hops_from_home(
    spark: SparkSession,
    data_dir: str,
    starts: Sequence[str] = (HOME_SLUG,),
    depth: int | None = None,
) -> DataFrame:
    """Return the undirected hop count from ``starts`` (default: home page) to each page and tag."""
    return SiteGraph.build(*_pages_and_files(spark, data_dir)).hops(starts, depth)


def site_neighbourhood(
    spark: SparkSession,
    data_dir: str,
    starts: Sequence[str] = (HOME_SLUG,),
    depth: int = 2,
) -> DataFrame:
    """Return the edges shown in the graph view around ``starts`` (default: home page)."""
    return SiteGraph.build(*_pages_and_files(spark, data_dir)).around(starts, depth)


def site_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the page link graph."""
    return SiteGraph.build(
        *_pages_and_files(spark, data_dir), with_tags=False
    ).components()


def site_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tag and parent tag with its page count and ten most recent pages."""
    return navigation.build_tag_index(_pages(spark, data_dir))


def site_folder_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each folder's subfolders and pages in display order."""
    return navigation.build_folder_index(_pages(spark, data_dir))


def site_explorer_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sidebar tree of folders and pages, in natural sort order by display name."""
    return navigation.build_explorer_tree(_pages(spark, data_dir))


def site_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's breadcrumbs from its ancestors and their display names."""
    return navigation.build_breadcrumbs(_pages(spark, data_dir))


def site_recent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently modified pages, as listed in the feed."""
    return navigation.get_recent_pages(_pages(spark, data_dir))


def site_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of each keyword search, ranking title matches above content matches."""
    documents = search.build_search_documents(_pages(spark, data_dir))
    return search.search_by_words(documents, _searches(spark, data_dir))


def site_tag_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of each tag search or tag-filtered keyword search."""
    return search.search_by_tag(_pages(spark, data_dir), _searches(spark, data_dir))


def site_search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching snippet for each search result."""
    return search.build_search_snippets(
        _pages(spark, data_dir), _searches(spark, data_dir)
    )
