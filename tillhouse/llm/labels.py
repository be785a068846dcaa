"""Join labels to document texts and assign documents to holdout folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import sanitize_text
from tillhouse.scratch import materialize

# Broadcast up to this many labels (about 30 MB in memory). Larger sets use a shuffle join.
_MAX_BROADCAST_LABELS = 1_000_000


def in_fold(fold: int, n_folds: int, id_column: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    return (F.crc32(F.col(id_column).cast("string")) % n_folds).eqNullSafe(fold)


def get_valid_labels(
    labels: DataFrame, label_column: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return one 0/1 ``label`` per ``id``, dropping nulls and ids with conflicting labels."""
    return (
        labels.select(
            F.col(id_column).alias("id"),
            F.col(label_column).try_cast("int").alias("label"),
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Inner-join documents to ``get_valid_labels`` output, returning ``id``, ``text``, ``label``."""
    materialized_labels = materialize(labels)
    join_strategy = (
        "broadcast"
        if materialized_labels.count() <= _MAX_BROADCAST_LABELS
        else "shuffle_hash"
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(materialized_labels.hint(join_strategy), "id").withColumn(
        "text", sanitize_text("text")
    )
