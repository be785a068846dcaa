"""Deduplicate blocks of lines across documents, keeping the earliest occurrence.

Overlapping documents are found through *anchors*: the hash of one long line, of enough consecutive
short lines to reach the same size, or of an entire shorter text. Boilerplate lines such as a
licence notice therefore never pair different documents on their own. Each line selects the rarest
shared anchor covering it, and its document is paired with the first one containing that anchor. A
passage in a million documents thus produces only a million pairs, so frequent anchors need not be
dropped. Each pair is then aligned with patience diff, from the first to the last shared line, and
all common blocks are removed. Until the final join, only hashes are shuffled, never text.
"""

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import row_identity, unused_column_name, with_temp_columns
from tillhouse.llm.patience import Alignment
from tillhouse.scratch import materialize, materialize_with_cleanup

_DOC_KEY = ["doc", "digest"]
_PADDING = " \t\v\f\r"


def remove_common_blocks(
    docs: DataFrame,
    min_block_chars: int = 100,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove from each text the blocks it shares with a document that has a smaller id.

    Lines are split on ``\\n`` and trimmed before comparison. Documents are paired if they share
    consecutive lines totalling at least ``min_block_chars``, including newlines, so the default
    covers any fifty-word passage. Shorter documents are paired if all their lines match. Every
    block shared by a pair, however short, is removed from the later document. Blank lines do not
    interrupt a block, and are removed only if they fall inside one.
    ``removed_lines`` lists the zero-based numbers of the removed lines.

    Every row is returned, even if its text ends up empty. Null and empty texts are unchanged. Null
    ids sort last. Rows with equal ids do not affect each other, so duplicate rows get the same
    result. Lines are not deduplicated within a single document.
    """

    def find_duplicate_lines() -> DataFrame:
        signatures = materialize(_build_line_signatures(docs, id_column, text))
        pairs = materialize(_find_candidate_pairs(signatures, min_block_chars))
        return _find_common_lines(pairs, signatures)

    deletions = materialize_with_cleanup(docs.sparkSession, find_duplicate_lines)
    keyed_docs, join_keys = with_temp_columns(docs, row_identity(id_column, text))
    removed_column = unused_column_name(keyed_docs, "gone")
    # A hash join avoids sorting the texts; its build side contains only line numbers.
    joined = keyed_docs.join(
        deletions.toDF(*join_keys, removed_column).hint("shuffle_hash"),
        join_keys,
        "left",
    )
    deduped_text = F.when(F.col(removed_column).isNull(), F.col(text)).otherwise(
        _remove_lines(F.col(text), F.col(removed_column))
    )
    removed_lines = F.coalesce(removed_column, F.array().cast("array<int>"))
    return joined.withColumns(
        {text: deduped_text, "removed_lines": removed_lines}
    ).drop(*join_keys, removed_column)


def _find_candidate_pairs(signatures: DataFrame, min_block_chars: int) -> DataFrame:
    """Pair each document with the ``earlier`` ones where its rarest shared anchors first occur."""
    anchors = materialize(_build_anchors(signatures, min_block_chars))
    shared_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(
            F.count("*").alias("frequency"), F.min(F.struct(*_DOC_KEY)).alias("earlier")
        )
        .filter("frequency > 1")
    )
    return (
        anchors.join(shared_anchors, "anchor")
        .filter("earlier.doc < doc")
        .withColumn("place", F.explode(F.sequence("first", "last")))
        .groupBy(*_DOC_KEY, "place")
        .agg(F.min(F.struct("frequency", "earlier")).alias("rarest"))
        .select(*_DOC_KEY, "rarest.earlier")
        .distinct()
    )


def _build_line_signatures(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Return the line number, hash and size of each distinct document's non-blank ``lines``."""

    def build_signature(line: Column, line_number: Column) -> Column:
        size = F.length(line) + 1
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            size.alias("size"),
        )

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    lines = F.filter(
        F.transform(trimmed, build_signature), lambda line: line["size"] > 1
    )
    key_columns = [
        expr.alias(name) for name, expr in row_identity(id_column, text).items()
    ]
    return docs.select(*key_columns, lines.alias("lines")).dropDuplicates(_DOC_KEY)


def _build_anchors(signatures: DataFrame, min_chars: int) -> DataFrame:
    """Hash the shortest blocks of at least ``min_chars`` that start or end at each line.

    A text shorter than ``min_chars`` is hashed as a whole.
    """
    doc_window = Window.partitionBy(*_DOC_KEY)
    total_chars = F.aggregate(
        "lines.size", F.lit(0).cast("bigint"), lambda acc, size: acc + size
    )

    def build_anchor(order_key: Column) -> Column:
        block_window = doc_window.orderBy(order_key).rangeBetween(
            Window.currentRow, min_chars - 1
        )
        lines = F.sort_array(
            F.collect_list(F.struct("place", "hash")).over(block_window)
        )
        anchor = F.struct(
            F.xxhash64(lines["hash"]).alias("anchor"),
            F.min("place").over(block_window).alias("first"),
            F.max("place").over(block_window).alias("last"),
        )
        return F.when(F.sum("size").over(block_window) >= F.col("needed"), anchor)

    end = F.col("end")
    return (
        signatures.withColumn("needed", F.least(total_chars, F.lit(min_chars)))
        .select(*_DOC_KEY, "needed", F.posexplode("lines").alias("place", "line"))
        .select(*_DOC_KEY, "needed", "place", "line.hash", "line.size")
        .withColumn("end", F.sum("size").over(doc_window.orderBy("place")))
        .withColumns(
            {"onward": build_anchor(end - F.col("size")), "back": build_anchor(-end)}
        )
        .select(
            *_DOC_KEY,
            F.inline(F.array("onward", F.nullif(F.col("back"), F.col("onward"))))
        )
        .filter("anchor IS NOT NULL")
    )


def _find_common_lines(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the line numbers covered by common blocks for each later document in ``pairs``."""

    def align(later: pa.Array, earlier: pa.Array) -> pa.Array:
        blocks_per_pair = [
            _find_common_blocks(*[hashes.values.to_numpy().tolist() for hashes in pair])
            for pair in zip(later, earlier)
        ]
        return pa.array(
            blocks_per_pair,
            pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])),
        )

    align_udf = F.arrow_udf(align, "array<struct<start: int, stop: int>>")
    lines = F.col("lines")
    line_numbers = F.transform(
        align_udf("lines.hash", "theirs"),
        lambda block: F.sequence(
            lines[block.start]["number"], lines[block.stop - 1]["number"]
        ),
    )
    later_hashes = lines["hash"]
    earlier_hashes = F.col("theirs")
    common_hashes = F.col("common")
    earlier_docs = signatures.select(F.struct(*_DOC_KEY), "lines.hash").toDF(
        "earlier", "theirs"
    )
    return (
        pairs.join(signatures, _DOC_KEY)
        .join(earlier_docs, "earlier")
        .withColumn("common", F.array_intersect(later_hashes, earlier_hashes))
        .withColumn("lines", _trim_to_overlap(lines, later_hashes, common_hashes))
        .withColumn(
            "theirs", _trim_to_overlap(earlier_hashes, earlier_hashes, common_hashes)
        )
        .select(*_DOC_KEY, F.explode(F.flatten(line_numbers)).alias("number"))
        .groupBy(*_DOC_KEY)
        .agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    )


def _trim_to_overlap(lines: Column, hashes: Column, common_hashes: Column) -> Column:
    """Slice ``lines`` from the first to the last line whose hash is in ``common_hashes``."""

    def count_leading_unmatched(values: Column) -> Column:
        return (
            F.array_position(
                values, F.get(F.array_intersect(values, common_hashes), 0)
            ).cast("int")
            - 1
        )

    n_leading = count_leading_unmatched(hashes)
    n_trailing = count_leading_unmatched(F.reverse(hashes))
    return F.slice(lines, n_leading + 1, F.size(lines) - n_leading - n_trailing)


def _find_common_blocks(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Return common blocks of any size as index ranges into ``later``.

    A single alignment cannot capture moved or duplicated blocks, so unmatched ranges are realigned
    separately. They are first split wherever no block can continue, so that a frequently repeated
    line does not cost one pass per occurrence.
    """
    alignment = Alignment(later, earlier)
    earlier_bigrams = set(pairwise(earlier))

    def split_range(start: int, stop: int) -> list[tuple[int, int]]:
        splits = [
            i
            for i in range(start + 1, stop)
            if (later[i - 1], later[i]) not in earlier_bigrams
        ]
        return list(pairwise([start, *splits, stop])) if start < stop else []

    common_blocks = []
    pending_ranges = [(0, len(later))]
    while pending_ranges:
        start, stop = pending_ranges.pop()
        blocks = sorted(block[:2] for block in alignment.common_blocks(start, stop))
        common_blocks += blocks
        for block_start, block_stop in [*blocks, (stop, stop)] if blocks else ():
            pending_ranges += split_range(start, block_start)
            start = max(start, block_stop)
    return common_blocks


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based positions from ``text``."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # The one-element array binds the lines to a lambda variable, so the text is split only once.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
