"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. Every stage
except the last returns a DataFrame with ``DOCUMENT_COLUMNS``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import line_dedup, mixing, packing, simhash, tokenizing, toxicity
from tillhouse.llm.queries import balanced_mix, recompute_n_chars, toxicity_model
from tillhouse.operators.columns import repartition_if_small
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import read_dataset

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return toxicity.drop_toxic(
        repartition_if_small(docs.select(DOCUMENT_COLUMNS)),
        toxicity_model(spark, sf_dir),
    )


def remove_common_blocks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document. No documents are dropped."""
    deduped_df = line_dedup.remove_common_blocks(docs.select(DOCUMENT_COLUMNS))
    return recompute_n_chars(deduped_df).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    documents = docs.select(DOCUMENT_COLUMNS)
    return simhash.drop_near_duplicates(documents, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources to their target share and interleave all sources."""
    mixed_df = balanced_mix(recompute_n_chars(docs.select(DOCUMENT_COLUMNS)))
    return mixing.sort_by_schedule(mixed_df).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece's token ids and its position in a 2048-token sequence."""
    return packing.pack_pieces(
        tokenizing.tokenize_into_pieces(docs, tokenizing.read_tokenizer())
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_common_blocks),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
