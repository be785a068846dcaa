"""Build the documentation site's data, either in full or incrementally from file events."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import repartition_if_small
from tillhouse.operators.merge import (
    DELETE,
    apply_changes,
    latest_changes,
    upsert_newer,
)
from tillhouse.operators.ordering import top_per_group
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_concurrently
from tillhouse.site import pages
from tillhouse.site.front_matter import page_time
from tillhouse.site.links import (
    link_destinations,
    build_unique_name_lookup,
    with_link_names,
)
from tillhouse.site.navigation import get_recently_modified
from tillhouse.site.slugs import (
    DEFAULT_IGNORE,
    last_segment,
    deduplicate_pages_by_slug,
    simplify_slug,
    with_slugs,
)
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.table import (
    Table,
    hash_partition,
    parse_bucket_count,
    get_partition_columns,
)

FEED_ENTRIES = 10

_MIN_BUCKETS, _MAX_BUCKETS = 16, 4096
_FILES_PER_BUCKET = 20_000

_ENTRY_DDL = (
    "slug string, path string, title string, {} array<string>, tags array<string>"
)
_FEED_DDL = "loc string, title string, modified timestamp, description string"

_MERGE_BY_PATH = partial(apply_changes, keys=["path"])


class SiteBuild:
    """Site output tables under a common root directory.

    Alongside the JSON exports, it stores every parsed file (including drafts and files excluded by
    slug collisions) and two lookups by file name: files with that name, and pages linking to it.
    All tables except the feed are hash-partitioned into ``buckets`` by slug or name, so an update
    reads and rewrites only affected buckets. Omit ``buckets`` to reuse an existing build's count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ignore: Sequence[str] = DEFAULT_IGNORE,
        policy: str = "remove_drafts",
        strategy: str = "shortest",
        keep_empty: bool = True,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.ignore = ignore
        self.policy = policy
        self.strategy = strategy
        self.keep_empty = keep_empty
        partition_columns = get_partition_columns(Folder(spark, f"{root}/parsed_files"))
        buckets = buckets or parse_bucket_count(partition_columns) or _MIN_BUCKETS

        def make_table(name: str, ddl: str, by: str = "slug", **options: str) -> Table:
            partition = hash_partition(buckets, by)
            ddl = ", ".join([ddl, *[f"{bucket} int" for bucket in partition]])
            return Table(spark, f"{root}/{name}", ddl, partition, **options)

        self.parsed = make_table(
            "parsed_files",
            f"{_ENTRY_DDL.format('targets')}, content string, description string, "
            "modified timestamp, front_matter string, draft boolean, publish boolean",
        )
        self.applied = make_table(
            "applied_events", "slug string, path string, change_id bigint"
        )
        self.file_names = make_table(
            "file_names", "name string, slug string, path string", by="name"
        )
        self.link_names = make_table(
            "link_names", "name string, slug string", by="name"
        )
        self.recent = make_table("newest_by_bucket", f"slug string, {_FEED_DDL}")
        make_export = partial(make_table, format="json")
        self.index = make_export(
            "content_index", f"{_ENTRY_DDL.format('links')}, content string"
        )
        self.sitemap = make_export("sitemap", "loc string, modified timestamp")
        self.problems = make_export(
            "front_matter_problems", "path string, front_matter string"
        )
        self.feed = Table(spark, f"{root}/feed", f"pos int, {_FEED_DDL}", format="json")

    def build(self, files: DataFrame) -> None:
        """Run a full build from a DataFrame of files, overwriting any previous build."""
        if self.applied.exists():
            self.applied.replace(self.spark.createDataFrame([], self.applied.schema))
        self.parsed.replace(_parse(with_slugs(files, self.ignore)))
        parsed = self.parsed.read()
        with scratch_scope():
            unique_pages = deduplicate_pages_by_slug(parsed)
            outputs = [
                (
                    self.index,
                    self._entries(unique_pages, build_unique_name_lookup(parsed)),
                ),
                (self.file_names, _with_file_name(parsed)),
                (self.link_names, _linked_names(parsed)),
                *self._listings(unique_pages),
            ]
            run_concurrently(
                self.spark, *[partial(table.replace, df) for table, df in outputs]
            )
        self.feed.replace(get_recently_modified(self.recent.read(), FEED_ENTRIES))

    def update(self, events: DataFrame) -> None:
        """Apply each file's latest ``add``, ``change`` or ``delete`` event, by ``change_id``.

        The result matches a full build of the updated files, even if events are replayed or arrive
        late in another call. Links are re-resolved only for changed pages and for pages linking
        to a file name that now resolves differently.
        """
        with scratch_scope():
            changes = materialize(
                _with_file_name(_parse(self._due(events), "op", "change_id"))
            )
            self._store_parsed(changes)
            stale_slugs = materialize(
                changes.select("slug").union(self._relinked(changes)).distinct()
            )
            self._renew_exports(stale_slugs, changes)
            # Merge file names last so a retry after a failure can still detect which names changed.
            self.file_names.merge(changes, _MERGE_BY_PATH)

    def content_index(self) -> DataFrame:
        """Read each published page's slug, path, title, links, tags and text from the export."""
        return self.index.read().drop(*self.index.partitions)

    def _listed(self, unique_pages: DataFrame) -> DataFrame:
        published = pages.filter_published(unique_pages, self.policy)
        return published if self.keep_empty else published.filter("content != ''")

    def _entries(self, unique_pages: DataFrame, name_lookup: DataFrame) -> DataFrame:
        published = self._listed(unique_pages)
        links = (
            link_destinations(published, name_lookup, self.strategy)
            .groupBy(F.col("src").alias("slug"))
            .agg(
                F.sort_array(F.collect_set(simplify_slug(F.col("dst")))).alias("links")
            )
        )
        return published.join(links, "slug", "left").withColumn(
            "links", F.coalesce("links", F.array())
        )

    def _listings(self, unique_pages: DataFrame) -> list[tuple[Table, DataFrame]]:
        """Pair each smaller output with its rows. ``unique_pages`` must cover complete buckets."""
        published = self._listed(unique_pages).withColumn(
            "loc", simplify_slug(F.col("slug"))
        )
        order_by = [F.desc_nulls_last("modified"), "slug"]
        return [
            (self.sitemap, published),
            (
                self.recent,
                top_per_group(
                    published, list(self.parsed.partitions), order_by, FEED_ENTRIES
                ),
            ),
            (self.problems, unique_pages.filter("front_matter != 'ok'")),
        ]

    def _due(self, events: DataFrame) -> DataFrame:
        """Return the latest event for each file, unless a newer one has already been applied."""
        latest = with_slugs(
            latest_changes(events, ["path"], ["change_id"]), self.ignore
        )
        applied = self.applied.read_touched(latest).selectExpr(
            "path", "change_id AS last_id"
        )
        pending = latest.join(applied, "path", "left").filter(
            "change_id >= nvl(last_id, change_id)"
        )
        null_ts = F.lit(None).cast("timestamp")
        return pending.withColumns(
            {"modified_at": F.col("changed_at"), "committed_at": null_ts}
        )

    def _store_parsed(self, changes: DataFrame) -> None:
        """Store parsed changes. Link names are append-only; a stale entry only costs a lookup."""
        existing = self.parsed.read_touched(changes).join(changes, "path", "left_semi")
        self.link_names.append(_linked_names(changes).subtract(_linked_names(existing)))
        upsert_latest = partial(upsert_newer, keys=["path"], version=["change_id"])
        run_concurrently(
            self.spark,
            lambda: self.applied.merge(
                changes.select("slug", "path", "change_id"), upsert_latest
            ),
            lambda: self.parsed.merge(changes, _MERGE_BY_PATH),
        )

    def _unique_among(self, names: DataFrame, changes: DataFrame) -> DataFrame:
        """Run ``build_unique_name_lookup`` for the given names, with ``changes`` applied."""
        existing = self.file_names.read_touched(names).select("name", "slug", "path")
        return build_unique_name_lookup(
            _MERGE_BY_PATH(existing, changes).join(names, "name", "left_semi")
        )

    def _relinked(self, changes: DataFrame) -> DataFrame:
        """Return slugs of pages linking to a name that became unique, became ambiguous or moved."""
        before, after = (
            self._unique_among(changes, df) for df in (changes.limit(0), changes)
        )
        changed_names = materialize(
            before.subtract(after).union(after.subtract(before))
        )
        backlinks = self.link_names.read_touched(changed_names).join(
            changed_names, "name", "left_semi"
        )
        return backlinks.select("slug")

    def _renew_exports(self, stale_slugs: DataFrame, changes: DataFrame) -> None:
        unique_pages = deduplicate_pages_by_slug(self.parsed.read_touched(stale_slugs))
        affected_pages = materialize(
            unique_pages.join(stale_slugs, "slug", "left_semi")
        )
        name_lookup = self._unique_among(
            materialize(_linked_names(affected_pages)), changes
        )
        op = F.when(F.col("path").isNull(), DELETE).otherwise("change")
        entries = stale_slugs.join(
            self._entries(affected_pages, name_lookup), "slug", "left"
        ).withColumn("op", op)

        def rewrite_buckets(table: Table, df: DataFrame) -> None:
            table.rewrite(stale_slugs, lambda _: df)

        run_concurrently(
            self.spark,
            lambda: self.index.merge(entries, partial(apply_changes, keys=["slug"])),
            *[
                partial(rewrite_buckets, *listing)
                for listing in self._listings(unique_pages)
            ],
        )
        self.feed.replace(get_recently_modified(self.recent.read(), FEED_ENTRIES))


def build_site(
    spark: SparkSession,
    content: str | DataFrame,
    output: str,
    ignore: Sequence[str] = DEFAULT_IGNORE,
    **options,
) -> SiteBuild:
    """Build the site's data from a content directory or a DataFrame of files.

    ``options`` are passed to ``SiteBuild``. The default bucket count scales with the file count.
    """
    files = pages.read_corpus(spark, content) if isinstance(content, str) else content
    buckets = min(max(files.count() // _FILES_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS)
    site = SiteBuild(spark, output, ignore, **{"buckets": buckets} | options)
    site.build(files if isinstance(content, str) else repartition_if_small(files))
    return site


def _parse(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    plain_text = F.col("text")
    return (
        pages.parse_files(files)
        .select("*", pages.text())
        .select(
            *passthrough_columns,
            "slug",
            "path",
            "title",
            pages.link_targets(),
            F.sort_array(pages.all_tags()).alias("tags"),
            plain_text.alias("content"),
            pages.description(plain_text),
            page_time("modified"),
            F.col("matter.status").alias("front_matter"),
            "draft",
            "publish",
        )
    )


def _with_file_name(files: DataFrame) -> DataFrame:
    return files.withColumn("name", last_segment(F.col("slug")))


def _linked_names(parsed: DataFrame) -> DataFrame:
    """Return the bare file names each page links to. Only these links depend on other files."""
    links = with_link_names(parsed.select("slug", F.explode("targets").alias("target")))
    return links.filter(~F.col("name").contains("/")).select("name", "slug").distinct()
