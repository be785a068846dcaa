"""Tests for tokenization, best-fit decreasing, its lower bound and cross-partition exchanges."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    with_conflicting_columns,
)
from tests.samples import make_df
from tillhouse.llm import tokenizing
from tillhouse.llm.bins import best_fit_decreasing, lower_bound
from tillhouse.llm.packing import assemble_sequences, pack_pieces
from tillhouse.llm.queries import packed_sequences
from tillhouse.llm.tokenizing import (
    ID_TYPE,
    Encoder,
    read_tokenizer,
    tokenize_into_pieces,
)

PIECE_DDL = "doc_id bigint, piece int, length bigint"


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    choices = [
        (*loads[:n], load + first, *loads[n + 1 :]) for n, load in enumerate(loads)
    ]
    feasible = [choice for choice in choices if max(choice) <= capacity]
    return min(
        min_bin_count(rest, capacity, choice) for choice in [*feasible, (*loads, first)]
    )


def expected_pieces(texts: list[tuple], capacity: int) -> list[tuple]:
    """Return the expected (doc_id, piece, start, length, ids) row for each piece."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    pieces = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        stops = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            id_bytes = np.array(ids[start:stop], ID_TYPE).tobytes()
            pieces.append((doc_id, piece_index, start, stop - start, id_bytes))
    return pieces


def count_sequences(packed_df, capacity: int) -> int:
    """Count sequences, asserting no gaps or overflow and correct per-partition counts and bounds."""
    sequences = defaultdict(list)
    partitions = defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        sequences[row.sequence_id].append(row)
        partitions[row.partition, row.sequences, row.lower_bound].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= capacity
    for (_, count, bound), pieces in partitions.items():
        assert count == len({piece.sequence_id for piece in pieces})
        assert (
            count
            >= bound
            == lower_bound(np.array([piece.length for piece in pieces]), capacity)
        )
    return len(sequences)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=7), st.integers(20, 23))
def test_optimum_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    bound = lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= min_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


def test_best_fit_selects_fullest_feasible_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 9, 10, 12]), 20)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 1, 0], [19, 10, 0, 0])


@pytest.mark.parametrize(
    ("lengths", "bound"), [([34] * 30, 15), ([70] * 10 + [31] * 9, 13)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 20_000)
    rng = random.Random(12)
    tokenizer_json = read_tokenizer(name)
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [*"abZ1.,×' '  \n\t\x1c\x85\xa0\u2003é😀", "'s", "<|endoftext|>", "the"]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(13)
    pieces_df = make_df(
        spark, [(n, 0, rng.randint(15, 60)) for n in range(3000)], PIECE_DDL
    )
    baseline_df, exchanged_df = (
        pack_pieces(pieces_df, 100, 60, exchanges) for exchanges in (0, 3)
    )
    assert exchanged_df.count() == 3000
    assert count_sequences(exchanged_df, 100) < count_sequences(baseline_df, 100)


def test_packing_round_trips_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    expected = expected_pieces([(row.doc_id, row.text) for row in docs.collect()], 16)
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(docs, read_tokenizer(), capacity=16)
    )
    packed_df = pack_pieces(pieces_df, capacity=16)
    assert_rows(packed_df.select("doc_id", "piece", "start", "length", "ids"), expected)

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_sequences(packed_df, 16)
    unpacked = [
        (str(doc_id), ids.tobytes())
        for row in sequences
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, ID_TYPE), np.cumsum(row.lengths)),
        )
    ]
    assert sorted(unpacked) == sorted((str(piece[0]), piece[-1]) for piece in expected)


def test_exact_multiple_of_capacity_produces_no_empty_piece(spark):
    pieces_df = tokenize_into_pieces(
        make_documents(spark, ["a" + " a" * 6, *EDGE_CASE_TEXTS[:2]]),
        read_tokenizer(),
        4,
    )
    assert_rows(
        pieces_df.drop("ids"), [(0, 0, 0, 4), (0, 1, 4, 4), (1, 0, 0, 1), (2, 0, 0, 1)]
    )


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents(spark, []), read_tokenizer())
        ).collect()
        == []
    )
    for length in (None, 0, 11):
        with pytest.raises(PythonException, match="from 1 to 10"):
            pack_pieces(make_df(spark, [(1, 0, length)], PIECE_DDL), capacity=10)


def test_query_packs_all_tokens_within_one_percent_overhead(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    pieces = expected_pieces([(doc["doc_id"], doc["text"]) for doc in docs], 2048)
    packed_df = packed_sequences(spark, sample_dir)
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"),
        [(*piece, zlib.crc32(ids)) for *piece, ids in pieces],
    )
    assert (
        count_sequences(packed_df, 2048)
        < 1.01 * sum(piece[3] for piece in pieces) / 2048
    )
