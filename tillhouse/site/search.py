"""Run a batch of searches (``search_id``, ``search_text``) in one pass over the pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.text import collapse_space, trim, words
from tillhouse.operators.columns import compute_once
from tillhouse.operators.ordering import top_per_group
from tillhouse.scratch import checkpoint, materialize
from tillhouse.session import default_settings
from tillhouse.site.pages import all_tags, filter_published, text

HITS_PER_FIELD = 8
WINDOW_WORDS = 30

# Fields to search, in priority order: hits in an earlier field rank first.
SEARCH_FIELDS = ("title", "content")

_PREFIX_LENGTHS = (16, 8, 4, 2, 1)

# Target bytes of page data per task. The resulting matches take many times as much memory.
_TASK_BYTES = 4 * 1024 * 1024

# Target rows (candidates plus matched terms) for each task to filter and rank.
_TASK_ROWS = 250_000


def build_search_documents(pages: DataFrame) -> DataFrame:
    """Materialize the searchable fields of the published pages as a scratch table."""
    return materialize(filter_published(pages).select("slug", "title", text()))


def tokenize(content: Column) -> Column:
    """Split text on whitespace into lowercase tokens, preserving accents and punctuation."""
    return words(collapse_space(F.lower(content)))


def search_by_words(
    documents: DataFrame, searches: DataFrame, n: int = HITS_PER_FIELD
) -> DataFrame:
    """Run the searches that do not start with ``#`` against ``build_search_documents`` output.

    A field matches if every search term is a prefix of one of its tokens, and is ranked by the
    earliest position of the first term. Returns the top ``n`` hits per field, deduplicated by page.
    """
    search_text = F.col("search_text")
    word_searches = searches.filter(~search_text.startswith("#")).select(
        "search_id",
        F.lit("").alias("tag"),
        F.array_distinct(tokenize(search_text)).alias("terms"),
    )
    return _execute_searches(documents, word_searches, n)


def search_by_tag(
    pages: DataFrame, searches: DataFrame, n: int = HITS_PER_FIELD
) -> DataFrame:
    """Run ``#prefix`` (case-insensitive tag prefix) and ``#tag words`` (exact tag) searches."""
    published = materialize(
        filter_published(pages).select("slug", "title", "body", all_tags())
    )
    page_tags = published.select("slug", F.explode("tags").alias("tag"))
    query_text = F.col("rest")
    tag = F.substring_index("rest", " ", 1)
    tag_searches = (
        searches.filter(F.col("search_text").startswith("#"))
        .select("search_id", trim(F.substr("search_text", F.lit(2))).alias("rest"))
        .filter(query_text != "")
    )

    terms = F.array_distinct(tokenize(F.substr(query_text, F.length(tag) + 1)))
    scoped_searches = tag_searches.filter(query_text.contains(" ")).select(
        "search_id", tag.alias("tag"), terms
    )
    # Extract and tokenize text only for pages that have a requested tag.
    matched_page_tags = materialize(page_tags.join(scoped_searches, "tag", "left_semi"))
    tagged_pages = published.join(matched_page_tags, "slug", "left_semi")
    documents = materialize(tagged_pages.select("slug", "title", text()))
    word_hits = _execute_searches(
        documents,
        scoped_searches.toDF("search_id", "tag", "terms"),
        n,
        matched_page_tags,
    )

    prefix_searches = tag_searches.filter(~query_text.contains(" ")).select(
        "search_id", F.lower(query_text).alias("term")
    )
    prefix_matches = _match_prefixes(
        page_tags.select("slug", F.lower("tag").alias("token")), prefix_searches
    )
    top_matches = checkpoint(
        top_per_group(prefix_matches.distinct(), ["term"], ["slug"], n)
    )
    tag_hits = prefix_searches.join(top_matches, "term").withColumn(
        "field", F.lit("tags")
    )
    return word_hits.union(tag_hits.select(*word_hits.columns))


def build_search_snippets(pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Build a snippet from the best-matching passage of each ``search_by_words`` hit."""
    documents = build_search_documents(pages)
    hits = materialize(
        search_by_words(documents, searches)
        .join(searches, "search_id")
        .select(
            "search_id",
            "slug",
            F.array_distinct(tokenize(F.col("search_text"))).alias("terms"),
        )
    )
    passages = find_best_passage(documents.join(hits, "slug"))
    return passages.select("search_id", "slug", "window_start", "matches", "snippet")


def find_best_passage(hits: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Find the sliding window of ``text`` with the most words that prefix-match ``terms``.

    Ties resolve to the last window. Adds ``window_start``, ``matches`` and a ``snippet`` of up to
    ``2 * window_size`` words around the window's start.
    """
    page_words = F.col("_words")
    match_flags = F.col("_flags")

    def is_match(word: Column) -> Column:
        return F.exists("terms", lambda term: word.startswith(term))

    def score_window(start: Column) -> Column:
        match_count = F.size(
            F.array_remove(F.slice(match_flags, start + 1, window_size), False)
        )
        return F.struct(match_count.alias("matches"), start.alias("window_start"))

    # Score only the final window and those starting on a match: any other window could shift
    # right without losing a match.
    last_start = F.greatest(F.size(match_flags) - window_size, F.lit(0))
    match_starts = F.transform(
        match_flags, lambda flag, index: F.when(flag & (index < last_start), index)
    )
    best_window = F.array_max(
        F.transform(
            F.array_append(F.array_compact(match_starts), last_start), score_window
        )
    )

    snippet_start = F.greatest(F.col("window_start") - window_size, F.lit(0))
    snippet = F.concat_ws(
        "",
        F.when(snippet_start > 0, "..."),
        F.array_join(F.slice(page_words, snippet_start + 1, 2 * window_size), " "),
        F.when(snippet_start + 2 * window_size < F.size(page_words), "..."),
    )
    flagged_hits = compute_once(
        hits,
        _words=words(F.col("text")),
        _flags=F.transform(words(F.lower("text")), is_match),
    )
    return (
        flagged_hits.select("*", F.inline(F.array(best_window)))
        .withColumn("snippet", snippet)
        .drop("_words", "_flags")
    )


def _execute_searches(
    documents: DataFrame,
    searches: DataFrame,
    n: int,
    page_tags: DataFrame | None = None,
) -> DataFrame:
    """Return ranked hits per search, running each distinct (``tag``, ``terms``) query once."""
    searches = searches.filter(F.size("terms") > 0)
    distinct_queries = materialize(
        searches.groupBy("tag", "terms").agg(F.min("search_id").alias("query"))
    )
    query_terms = distinct_queries.withColumn("term", F.explode("terms"))
    matches, task_count = _match_searches(
        _build_term_index(documents, query_terms), query_terms
    )
    if page_tags is not None:
        matches = matches.join(page_tags, ["slug", "tag"], "left_semi")
    # Each task emits its top n per search, so the ranking shuffle must scale with the task count.
    ranking_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(task_count)
    }
    with default_settings(documents.sparkSession, ranking_conf):
        top_hits = checkpoint(
            top_per_group(matches, ["query", "field"], ["position", "slug"], n, "rank")
        )
    ranked_hits = (
        top_hits.groupBy("query", "slug")
        .agg(F.min(F.struct("field", "rank")).alias("best"))
        .withColumn(
            "pos", F.row_number().over(Window.partitionBy("query").orderBy("best"))
        )
    )
    field_name = F.get(F.lit(list(SEARCH_FIELDS)), F.col("best.field"))
    return (
        searches.join(distinct_queries, ["tag", "terms"])
        .join(ranked_hits, "query")
        .select("search_id", "pos", "slug", field_name.alias("field"))
    )


def _build_term_index(documents: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Materialize one ``entry`` per page and field; ``places`` maps terms to first positions."""
    return materialize(
        _match_prefixes(_postings(documents), query_terms)
        .groupBy("slug", "field", "term")
        .agg(F.min("position").alias("position"))
        .groupBy("slug", "field")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "position"))).alias(
                "places"
            )
        )
        .withColumn("entry", F.monotonically_increasing_id())
    )


def _match_searches(
    term_index: DataFrame, query_terms: DataFrame
) -> tuple[DataFrame, int]:
    """Match searches to the fields containing all their terms; return the pairs and task count.

    Candidates are limited to fields containing a search's rarest term. They are counted before
    the join, so that more pages or searches increase the task count rather than the task size.
    """
    term_positions = F.col("places")
    exploded_term = F.explode(F.map_keys(term_positions)).alias("term")
    term_counts = query_terms.join(
        term_index.select(exploded_term).groupBy("term").count(), "term", "left"
    )
    rarest_terms = materialize(
        term_counts.groupBy("query", "tag", "terms")
        .agg(
            F.min(F.struct(zero_if_null(F.col("count")).alias("rows"), "term")).alias(
                "rarest"
            )
        )
        .select("query", "tag", "terms", "rarest.*")
    )
    total_rows = (
        rarest_terms.select("rows")
        .union(term_index.select(F.size(term_positions)))
        .agg(F.sum("rows"))
        .first()[0]
    )
    task_count = _compute_task_count(term_index, total_rows, _TASK_ROWS)
    partitioned_index = term_index.repartition(task_count, "entry")
    candidates = partitioned_index.select("entry", exploded_term).join(
        rarest_terms, "term"
    )
    # Force a sort-merge join: the position maps compress so well on disk that Spark would
    # otherwise broadcast far too much data.
    matches = (
        candidates.join(partitioned_index.hint("merge"), "entry")
        .filter(F.forall("terms", lambda term: term_positions[term].isNotNull()))
        .select(
            "query",
            "tag",
            "slug",
            "field",
            term_positions[F.col("terms")[0]].alias("position"),
        )
    )
    return matches, task_count


def _compute_task_count(df: DataFrame, size: int | None, size_per_task: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        (size or 0) // size_per_task + 1,
    )


def _postings(documents: DataFrame) -> DataFrame:
    """Return each token with its position, repartitioning pages first to avoid shuffling matches.

    A task holds all matches for its pages, so the task count scales with the total page size.
    Computing that size takes an extra scan, so pass a materialized table.
    """
    total_bytes = documents.agg(
        F.sum(F.octet_length(F.concat_ws("", "slug", "title", "text")))
    ).first()[0]
    partitioned_docs = documents.repartition(
        _compute_task_count(documents, total_bytes, _TASK_BYTES), "slug"
    )
    contents = F.array(collapse_space(F.col("title")), "text")
    fields = F.posexplode(contents).alias("field", "content")
    tokens = F.posexplode(words(F.lower("content"))).alias("position", "token")
    return partitioned_docs.select("slug", fields).select("slug", "field", tokens)


def _match_prefixes(rows: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Replace each ``token`` with one row per query ``term`` that is a prefix of it.

    The join key, ``stem``, is a term's longest prefix with a length in ``_PREFIX_LENGTHS``.
    Truncating tokens to the same lengths turns the prefix match into an equi-join, leaving few
    candidates to check.
    """

    def build_prefixes(col_name: str) -> list[Column]:
        text = F.col(col_name)
        return [F.when(F.length(text) >= n, text.substr(1, n)) for n in _PREFIX_LENGTHS]

    terms = (
        query_terms.select("term")
        .distinct()
        .withColumn("stem", F.coalesce(*build_prefixes("term")))
    )
    return (
        rows.withColumn("stem", F.explode(F.array(*build_prefixes("token"))))
        .join(terms, "stem")
        .filter(F.col("token").startswith(F.col("term")))
        .drop("token", "stem")
    )
