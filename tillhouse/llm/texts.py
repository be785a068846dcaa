"""Batches of texts as flat arrays, for the work that happens inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work arrays are many times larger than their texts, so a task takes this much text at a time.
SLICE_BYTES = 1 << 20

_BYTES_PER_ROW = 64


class Words(NamedTuple):
    """The words of several texts in order, as ``codes`` into the ``distinct`` words."""

    codes: np.ndarray
    distinct: pa.Array
    per_text: np.ndarray


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that tells for each byte value whether it is among the ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


WHITE_SPACE = byte_lookup_table(b" \t\n\v\f\r")


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of texts of at most ``max_bytes``; a longer text is a run of its own."""
    ends = run_offsets(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offsets between the texts."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The pieces between the offsets as large strings or binaries, without copying."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The longest runs of ``word_bytes`` in each text."""
    data, offsets = to_utf8_buffer(texts)
    inside = word_bytes.take(data)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = inside[1:] != inside[:-1]
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    is_word = inside[cuts[:-1]]
    words = (
        array_from_buffer(data, cuts, pa.large_string())
        .filter(pa.array(is_word))
        .dictionary_encode()
    )
    per_text = np.diff(np.searchsorted(cuts[:-1][is_word], offsets))
    return Words(words.indices.to_numpy().astype(np.int64), words.dictionary, per_text)


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, its place within its run."""
    offsets = run_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integer or boolean values in each run."""
    return np.diff(run_offsets(values)[offsets])
