"""Best-fit decreasing bin packing within a partition, and a lower bound to certify optimality."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

# Maximum k to try for the Fekete-Schepers rounding functions u(k).
_MAX_ROUNDING = 12


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and its offset within that bin.

    Items are placed longest first, each in the fullest bin with enough free space. Ties keep their
    input order.
    """
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(free_sizes, length)
        if best_fit_idx == len(free_sizes):
            free_size = capacity
            bin_idx = num_bins
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[best_fit_idx]
            bin_idx = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        bins[item_idx], offsets[item_idx] = bin_idx, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_idx)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function rescales sizes so that any set of items that fit in a bin still fits.
    The rescaled total is then a lower bound (Fekete and Schepers, 2001). Two families are composed.
    The first, evaluated at every threshold, maps items below the threshold to zero and their
    complements to a full bin. The second is either the identity or a rounding to multiples of 1/k.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    scalings = [(sizes, capacity)]
    for k in range(1, _MAX_ROUNDING + 1):
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        scalings.append(
            (np.where(remainder == 0, sizes * k, quotient * capacity), k * capacity)
        )

    low = np.arange(capacity // 2 + 1)
    high = capacity + 1 - low
    num_full_bins = len(lengths) - np.cumulative_sum(counts, include_initial=True)[high]

    def compute_bound(scaled_sizes: np.ndarray, bin_size: int) -> int:
        prefix_sums = np.cumulative_sum(counts * scaled_sizes, include_initial=True)
        return int(
            np.max(
                num_full_bins
                + (prefix_sums[high] - prefix_sums[low] + bin_size - 1) // bin_size
            )
        )

    return max(compute_bound(*scaling) for scaling in scalings)
