"""Suffix arrays and maximal repeat detection for integer sequences.

Each sequence must end with a sentinel symbol that occurs nowhere else in it.
"""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of all suffixes in lexicographic order.

    Uses prefix doubling. Each pass sorts only the suffixes that are still tied, so typical prose
    needs two or three passes and only long repeats need more.
    """
    size = len(symbols)
    suffixes = np.argsort(symbols)
    keys = symbols[suffixes]
    tied_positions = np.arange(size)
    rank = np.empty(size, np.int64)
    prefix_length = 1
    while True:
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[suffixes[tied_positions]] = np.maximum.accumulate(
            np.where(is_group_start, tied_positions, 0)
        )
        tied_positions = tied_positions[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        if not len(tied_positions):
            return suffixes
        tied_suffixes = suffixes[tied_positions]
        keys = rank[tied_suffixes] * size + rank[tied_suffixes + prefix_length]
        sort_order = np.argsort(keys)
        suffixes[tied_positions], keys = tied_suffixes[sort_order], keys[sort_order]
        prefix_length *= 2


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in ``suffixes``.

    Only pairs preceded by different symbols are compared. Every other value is one less than that
    of the suffix starting one position earlier (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    current, previous = suffixes[1:], suffixes[:-1]
    irreducible = (symbols[current] == symbols[previous]) & (
        symbols[current - 1] != symbols[previous - 1]
    )
    match_ends = np.arange(len(symbols))
    match_ends[current[irreducible]] += _match_lengths(
        symbols, current[irreducible], previous[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of each repeat occurrence not contained in a longer repeat.

    Suffixes that begin with the same repeat form an LCP interval. The depth of the innermost
    interval containing a suffix is the larger of its two adjacent LCP values, which is the length
    of the longest repeat starting there. That repeat is maximal unless the repeat starting one
    position earlier extends as far.
    """
    suffixes = suffix_array(symbols)
    lcp = lcp_array(symbols, suffixes)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, starts + repeat_lengths[starts]


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes. The stride grows as pairs finish."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    stride = 1
    while len(active):
        stride = min(2 * stride, len(symbols) // len(active))
        offsets = lengths[active, None] + np.arange(stride)
        left_symbols = symbols.take(left[active, None] + offsets, mode="clip")
        mismatches = left_symbols != symbols.take(
            right[active, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
    return lengths
