"""Predefined queries that run each operator over a full dataset with production settings.

``data_dir`` contains the ``documents``, ``labels``, ``embeddings`` and ``pages`` Parquet datasets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import extraction, mixing, quality, search, toxicity
from tillhouse.llm.labels import in_fold, labelled_texts, get_valid_labels
from tillhouse.llm.line_dedup import remove_common_blocks
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.repetition import evaluate_repetition
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.tokenizing import read_tokenizer, tokenize_into_pieces
from tillhouse.operators.columns import repartition_if_small
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import read_dataset

# (held-out fold index, number of folds) for each classifier.
TOXICITY_HOLDOUT = (2, 4)
QUALITY_HOLDOUT = (0, 5)

# Maximum contribution of a single source to the mix, as a fraction of the corpus.
MAX_SOURCE_SHARE = 0.05

# Approximate number of characters in one training sequence.
BLOCK_CHARS = 8192


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in a source-balanced stream. Excess documents get no slot."""
    docs = read_dataset(spark, data_dir, "documents")
    doc_sizes = docs.select(
        "doc_id", "source", F.length("text").cast("bigint").alias("n_chars")
    )
    return balanced_mix(materialize(doc_sizes))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th embedding, excluding self-matches."""
    embeddings = read_dataset(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", search.quantize("embedding").alias("vector"))
    return search.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights fitted on pages with article markup."""
    pages = repartition_if_small(
        read_dataset(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    weights = extraction.fit_weights(extraction.label_articles(pages))
    return extraction.extract_main_text(pages, weights).select(
        "page_id", "url", "text", "n_chars"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return their positions and checksums."""
    pieces = tokenize_into_pieces(_read_texts(spark, data_dir), read_tokenizer())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out of training."""
    scored = toxicity.score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    held_out = in_fold(*TOXICITY_HOLDOUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "margin")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and report the removed lines."""
    return recompute_n_chars(
        remove_common_blocks(read_dataset(spark, data_dir, "documents"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for prose quality and flag those held out of training."""
    network = quality.fit_quality(
        *_read_training_data(spark, data_dir, "quality", QUALITY_HOLDOUT)
    )
    held_out = in_fold(*QUALITY_HOLDOUT).alias("held_out")
    scored = quality.score_quality(_read_texts(spark, data_dir), network)
    return scored.select("doc_id", held_out, "score", "predicted")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on all labelled documents outside the held-out fold."""
    docs, labels = _read_training_data(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    return toxicity.fit_toxicity(labelled_texts(docs, labels))


def balanced_mix(docs: DataFrame) -> DataFrame:
    """Mix sources by ``n_chars`` for one epoch, capping each at MAX_SOURCE_SHARE of the corpus."""
    doc_size = F.col("n_chars")
    source_sizes = mixing.source_sizes(docs, size=doc_size)
    quotas = mixing.capped_quotas(source_sizes, MAX_SOURCE_SHARE, BLOCK_CHARS)
    num_slots = sum(quotas.values())
    return mixing.mix_sources(
        docs, quotas, num_slots, BLOCK_CHARS, max_epochs=1, size=doc_size
    )


def recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current ``text`` column."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    )


def _read_training_data(
    spark: SparkSession, data_dir: str, label_column: str, holdout: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    docs, labels = (
        read_dataset(spark, data_dir, name).filter(~in_fold(*holdout))
        for name in ("documents", "labels")
    )
    return docs, get_valid_labels(labels, label_column)
