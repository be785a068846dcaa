"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.frames import sanitize_text
from tillhouse.llm.texts import (
    array_from_buffer,
    run_offsets,
    run_indices,
    positions_in_runs,
    slice_by_bytes,
    to_utf8_buffer,
)

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Per-task limit on the token id cache, in bytes of distinct words.
_MAX_REMEMBERED_BYTES = 1 << 23

_SLICE_BYTES = 1 << 21
_WORDS_PER_RUN = 64

_SPACES, _STOPS = " \n", ".,"


def read_tokenizer(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Read a ``tokenizers`` JSON definition. The directory defaults to ``TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 2048,
    eos_id: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``capacity`` tokens.

    Only the first piece of a document may be shorter. Each output row has the document id, the
    zero-based ``piece`` index, its ``start`` token offset, its ``length`` and its ``ids`` as bytes.
    A null or empty text yields one piece containing only ``eos_id``. Rows are tokenized
    independently, even if their document ids are null or duplicated.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            doc_ids, texts = batch.columns
            for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                ids, token_counts = encoder.encode(texts[row_slice])
                ids = np.insert(ids, np.cumsum(token_counts), eos_id)
                yield _split_into_pieces(
                    doc_ids[row_slice], ids, token_counts + 1, capacity
                )

    texts_df = docs.select(F.col(id_column).alias("id"), sanitize_text(text))
    piece_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    pieces_df = texts_df.mapInArrow(
        tokenize_batches, StructType([texts_df.schema["id"], *piece_schema])
    )
    return pieces_df.withColumnRenamed("id", id_column)


class Encoder:
    """Tokenizer wrapper that caches token ids per word where that gives identical output.

    A plain byte-level tokenizer never merges a character with following whitespace, or a letter
    with a period or comma, so texts can be split there. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = None
        if _is_plain_byte_level(self._tokenizer):
            self._token_bytes = _token_bytes(self._tokenizer)
            # The BPE cache would only see distinct words, and its memory outlives the tokenizer.
            self._tokenizer.model._resize_cache(0)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, offsets = to_utf8_buffer(texts)
        is_boundary = _word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = array_from_buffer(
            data, boundaries, pa.large_string()
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_counts = np.diff(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )
        return ids.flatten().to_numpy().astype(ID_TYPE), token_counts

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        cache_matches = pc.index_in(words, self._words)
        cache_indices = cache_matches.fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_matches.is_null())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in concatenated runs for speed, then map tokens to words by byte length."""
        data, offsets = to_utf8_buffer(words)
        is_run_boundary = ~_word_starts(data)[offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        ids, _ = self._encode_whole(
            array_from_buffer(data, offsets[is_run_boundary], pa.large_string())
        )
        token_offsets = np.searchsorted(run_offsets(self._token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are guaranteed token boundaries."""
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    # No two-byte character at or above U+00C0 is whitespace.
    after_non_space = (prev > ord(" ")) & (prev < 0x7F) | (prev2 >= 0xC3)
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_space, is_punct = (
        (current == ord(a)) | (current == ord(b)) for a, b in (_SPACES, _STOPS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = after_non_space & is_space | after_letter & is_punct
    return is_boundary


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, by id. Byte-level tokens have one character per byte."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return byte_lengths


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    delimiters = set(_SPACES + _STOPS)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, BPE)
        and isinstance(pre_tokenizer, ByteLevel)
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and not any(delimiters & set(token.content) for token in added_tokens)
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-token_counts // capacity)
    doc_indices = run_indices(pieces_per_doc)
    piece_indices = positions_in_runs(pieces_per_doc)
    lengths = np.where(
        piece_indices == 0, (token_counts[doc_indices] - 1) % capacity + 1, capacity
    )
    offsets = run_offsets(lengths)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": offsets[:-1] - run_offsets(token_counts)[doc_indices],
            "length": lengths,
            "ids": array_from_buffer(
                ids, offsets * ID_TYPE.itemsize, pa.large_binary()
            ).cast(pa.binary()),
        }
    )
