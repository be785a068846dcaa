"""The graph of published pages and their tags."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators import graph
from tillhouse.operators.columns import union_by_name
from tillhouse.scratch import materialize
from tillhouse.site.links import build_link_edges
from tillhouse.site.pages import all_tags, link_targets, filter_published

HOME_SLUG = "index"


@dataclass(frozen=True)
class SiteGraph:
    """Materialized ``pages`` (one ``node`` column) and their distinct ``edges`` to pages or tags."""

    pages: DataFrame
    edges: DataFrame

    @classmethod
    def build(
        cls, pages: DataFrame, files: DataFrame, with_tags: bool = True
    ) -> "SiteGraph":
        """Materialize the graph of parsed ``pages``, resolving links against slugs in ``files``."""
        tag_columns = [all_tags()] if with_tags else []
        published = materialize(
            filter_published(pages).select("slug", link_targets(), *tag_columns)
        )
        edges = build_link_edges(published, files)
        if with_tags:
            page_tags = published.select("slug", F.explode("tags").alias("tag"))
            edges = edges.union(
                page_tags.select("slug", F.concat(F.lit("tags/"), "tag"))
            ).distinct()
        return cls(published.select(F.col("slug").alias("node")), materialize(edges))

    def nodes(self) -> DataFrame:
        """Return all pages and tags with their ``kind`` and degrees, including isolated pages."""
        degrees = graph.degrees(self.edges)
        return degrees.join(self._kinds(), "node", "full_outer").select(
            "node",
            F.coalesce("kind", F.lit("tag")).alias("kind"),
            *[zero_if_null(F.col(name)).alias(name) for name in degrees.columns[1:]],
        )

    def hops(
        self, start_nodes: Sequence[str] = (HOME_SLUG,), max_depth: int | None = None
    ) -> DataFrame:
        """Return each node's hop distance from the nearest start node.

        The distance is null for nodes that are unreachable or beyond ``max_depth``.
        """
        distances = graph.compute_hop_distances(self.edges, start_nodes, max_depth)
        return self.nodes().select("node").join(distances, "node", "left")

    def around(
        self, start_nodes: Sequence[str] = (HOME_SLUG,), max_depth: int = 1
    ) -> DataFrame:
        """Return the edges among nodes within ``max_depth`` of a start node, for a graph view."""
        return graph.get_neighbourhood_edges(self.edges, start_nodes, max_depth)

    def components(self) -> DataFrame:
        """Return each page's connected component, identified by smallest slug, and its page count."""
        return graph.connected_components(self.pages, self.edges).withColumnRenamed(
            "node", "slug"
        )

    def local_graphs(self) -> DataFrame:
        """Count the nodes and edges in each page's ego graph (the page and its neighbours)."""
        adjacency = materialize(graph.neighbours(self.edges))
        neighbour_rows = adjacency.join(
            self._kinds().withColumnRenamed("node", "dst"), "dst", "left"
        ).select(
            F.col("src").alias("node"),
            F.lit(1).alias("nodes"),
            F.col("kind").isNull().cast("int").alias("tag_nodes"),
        )
        page_rows = self._kinds().withColumn("nodes", F.lit(1))
        sums = [
            zero_if_null(F.sum(name)).alias(name)
            for name in ("nodes", "tag_nodes", "edges")
        ]
        return (
            union_by_name(
                [
                    page_rows,
                    neighbour_rows,
                    graph.local_edge_counts(self.edges, adjacency),
                ]
            )
            .groupBy(F.col("node").alias("slug"))
            .agg(*sums, F.count("kind").alias("is_page"))
            .filter("is_page > 0")
            .drop("is_page")
        )

    def _kinds(self) -> DataFrame:
        return self.pages.withColumn("kind", F.lit("page"))
