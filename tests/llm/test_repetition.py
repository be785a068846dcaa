"""Tests for the suffix array and repetition rules against brute-force references."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    prose,
)
from tillhouse.llm.queries import repetition_verdicts
from tillhouse.llm.repetition import evaluate_repetition
from tillhouse.llm.suffix_array import lcp_array, maximal_repeats, suffix_array

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

sequences = st.lists(st.integers(0, 2), max_size=40).map(lambda symbols: [*symbols, 9])


def expected_metrics(text: str | None) -> tuple:
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(covered),
        failed,
    )


@given(sequences)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    order = suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in order]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert lcp_array(np.array(symbols), order).tolist() == expected_lcp


@given(sequences)
def test_maximal_repeats_match_brute_force(symbols):
    spans = [
        (a, b) for a in range(len(symbols)) for b in range(a + 1, len(symbols) + 1)
    ]
    counts = Counter(tuple(symbols[a:b]) for a, b in spans)
    repeats = {(a, b) for a, b in spans if counts[tuple(symbols[a:b])] > 1}
    maximal = {(a, b) for a, b in repeats if not {(a - 1, b), (a, b + 1)} & repeats}
    assert set(zip(*maximal_repeats(np.array(symbols)))) == maximal


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "é#", " ", " ", " ", "\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "la " * 400_000, "a b c d e", "a b c d e"]
    result_df = evaluate_repetition(make_documents(spark, texts)).select(
        "doc_id", *MEASURES
    )
    assert_rows(
        result_df,
        [(doc_id, *expected_metrics(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_threshold_rejects_independently(spark):
    rng = random.Random(2)
    long_words = " ".join(letter * 40 for letter in "abcde")
    long_passage = prose(rng, 51)
    texts = [
        f"a b c d e {prose(rng, 90)} a b c d e",
        f"{long_words} {prose(rng, 90)} {long_words}",
        f"{long_passage} {prose(rng, 1000)} {long_passage}",
    ]
    result_df = evaluate_repetition(make_documents(spark, texts))
    assert_rows(
        result_df.select("doc_id", "longest_repeat", "base_failed", "kept"),
        [(0, 5, False, True), (1, 5, False, False), (2, 51, False, False)],
    )
    assert result_df.filter("doc_id = 0").first().repeat_spans == [(0, 5), (95, 100)]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    result_df = evaluate_repetition(docs)
    expected = [
        (row.doc_id, "mine", *expected_metrics(row.text)) for row in docs.collect()
    ]
    assert_rows(result_df.select("doc_id", "_fields_0", *MEASURES), expected)
    assert evaluate_repetition(docs.limit(0)).select("kept").collect() == []


def test_query_computes_metrics_for_every_document(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    result_df = repetition_verdicts(spark, sample_dir).select("doc_id", *MEASURES)
    assert_rows(
        result_df, [(doc["doc_id"], *expected_metrics(doc["text"])) for doc in docs]
    )
