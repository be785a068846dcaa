"""Quality rules for filtering repetitive texts.

A word-level suffix array finds the maximal repeats in each text. Their spans are merged, and the
rules limit both the fraction of the text they cover and the length of the longest repeat.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import per_text, sanitize_text, with_struct_fields
from tillhouse.llm.suffix_array import maximal_repeats
from tillhouse.llm.texts import (
    WHITE_SPACE,
    byte_lookup_table,
    run_offsets,
    run_indices,
    run_sums,
    split_words,
    to_utf8_buffer,
)

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint, "
    "repeat_chars bigint, longest_repeat bigint, "
    "repeat_spans array<struct<start: bigint, stop: bigint>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    A *repeat* is a sequence of at least ``repeat_words`` words that occurs more than once in a
    text.
    """

    repeat_words: int = 5
    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_covered_fraction: float = 0.2
    max_longest_repeat: int = 50


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag. Words are split on ASCII whitespace.

    * Basic statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any
      of ``#*$%&|<>``) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line).
    * ``repeat_spans`` are the merged spans of all repeats, including first occurrences, as
      half-open ranges of word indices. They cover ``n_repeat_words`` words and ``repeat_chars``
      code points. ``covered_fraction`` is ``repeat_chars / word_chars``, and ``longest_repeat``
      is measured in words.
    * ``base_failed`` flags texts with too few words or too many repeated words. ``kept`` also
      requires the covered fraction and the longest repeat to be within their limits.

    Rows are evaluated independently and without a shuffle, so duplicate rows get the same result.
    A null or empty text has zero-valued metrics and is rejected. Memory use is linear in the
    length of the longest text.
    """
    metrics_fn = partial(_compute_metrics, repeat_words=rules.repeat_words)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    covered_fraction = F.coalesce(
        F.try_divide("repeat_chars", "word_chars"), F.lit(0.0)
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_word_percent * n_words
    )
    no_long_repeat = F.col("longest_repeat") <= rules.max_longest_repeat
    return with_struct_fields(
        docs, per_text(metrics_fn, _METRICS_SCHEMA, text)
    ).withColumns(
        {
            "n_dup_lines": _count_duplicate_lines(sanitize_text(text)),
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": ~base_failed
            & (covered_fraction <= rules.max_covered_fraction)
            & no_long_repeat,
        }
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint")


def _compute_metrics(texts: pa.Array, repeat_words: int) -> pa.StructArray:
    """Compute metrics for a batch using one suffix array, with a disjoint alphabet per text."""
    words = split_words(texts, ~WHITE_SPACE)
    sentinel = len(words.distinct)
    codes = np.insert(words.codes, np.cumsum(words.per_text), sentinel)
    text_indices = run_indices(words.per_text + 1)
    text_offsets = run_offsets(words.per_text + 1)
    word_lengths = np.append(pc.utf8_length(words.distinct).to_numpy(), 0)[codes]

    starts, stops = maximal_repeats(text_indices * (sentinel + 1) + codes)
    meets_min_length = stops - starts >= repeat_words
    starts = starts[meets_min_length]
    stops = stops[meets_min_length]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], stops - starts)
    stop_by_start = np.zeros(len(codes), np.int64)
    stop_by_start[starts] = stops
    is_covered = np.maximum.accumulate(stop_by_start) > np.arange(len(codes))

    data, byte_offsets = to_utf8_buffer(texts)
    metrics = {
        "n_words": words.per_text,
        "word_chars": run_sums(word_lengths, text_offsets),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_SYMBOLS.take(data)), byte_offsets)
        ),
        "n_repeat_words": run_sums(is_covered, text_offsets),
        "repeat_chars": run_sums(word_lengths * is_covered, text_offsets),
        "longest_repeat": longest_repeat,
        "repeat_spans": _find_covered_spans(is_covered, text_indices, text_offsets),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def _find_covered_spans(
    is_covered: np.ndarray, text_indices: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Return the spans of covered words in each text. End-of-text sentinels are never covered."""
    boundaries = np.flatnonzero(np.diff(is_covered, prepend=False))
    word_positions = boundaries - text_offsets[text_indices[boundaries]]
    spans = pa.StructArray.from_arrays(
        [word_positions[::2], word_positions[1::2]], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries[::2], text_offsets), spans
    )
