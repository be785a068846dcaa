"""Document-level quality scoring with the ``byte_network`` model."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.byte_network import Network, TrainingConfig, split_into_chunks, train
from tillhouse.llm.frames import per_text, with_struct_fields
from tillhouse.llm.labels import labelled_texts
from tillhouse.scratch import scratch_scope


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 8000,
    max_bytes: int = 32 << 20,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> Network:
    """Train on the full texts of a deterministic sample of the ``get_valid_labels`` output.

    The sample is deduplicated and capped at ``max_texts`` rows and ``max_bytes`` of text. It is
    drawn from the labels, so the documents are scanned once and never shuffled. If either class
    has no examples, every text is scored with the smoothed proportion of label 1.
    """
    sampled_labels = labels.orderBy(F.xxhash64("id"), "id").limit(max_texts)
    sort_keys = [F.xxhash64("text"), "label"]
    text_bytes = F.octet_length("text")
    with scratch_scope():
        examples = labelled_texts(docs, sampled_labels, id_column, text).select(
            "text", "label"
        )
        sample = (
            examples.filter(text_bytes <= max_bytes)
            .distinct()
            .withColumn("rank", F.row_number().over(Window.orderBy(*sort_keys)))
            .withColumn("total", F.sum(text_bytes).over(Window.orderBy(*sort_keys)))
            .filter((F.col("rank") <= max_texts) & (F.col("total") <= max_bytes))
            .toArrow()
            .sort_by("rank")
        )
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), training)


def score_quality(
    docs: DataFrame, network: Network, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 (higher is better) and the ``predicted`` label.

    Texts are never truncated. Rows are scored independently and without a shuffle, so duplicate
    rows get the same score. A null or empty text is scored as a single chunk of padding. Scores at
    or above ``threshold`` are classified as good.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(split_into_chunks(texts)))

    scored = with_struct_fields(
        docs, F.struct(per_text(score_batch, "double", text).alias("score"))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
