"""Unigram and bigram lookup tables that may not fit in memory.

The ``expression`` column holds an n-gram: one word, or two words separated by a space. Frequent
n-grams are sent to every task. The rest stay in a DataFrame, with a Bloom filter that skips most
lookups of absent n-grams.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer n-grams, such as encoded data, stay distributed regardless of their frequency.
_MAX_LOCAL_CHARS = 128

# The Bloom filter uses one long per n-gram, capped at 16 MB. Beyond the cap, additional n-grams
# only raise the false positive rate.
_MAX_BLOOM_FILTER_LONGS = 1 << 21


class BloomFilter(NamedTuple):
    """A single-hash Bloom filter. False positives are possible, but false negatives are not."""

    longs: np.ndarray

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        positions = _bit_positions(hashes, len(self.longs))
        return (self.longs[positions >> 6] >> (positions & 63) & 1).astype(bool)


class DistributedNgrams(NamedTuple):
    """N-gram rows that are not collected to the driver, and a Bloom filter over their n-grams."""

    rows: DataFrame
    sieve: BloomFilter


def split_by_frequency(
    ngrams_df: DataFrame, max_local: int
) -> tuple[pa.Table, DistributedNgrams | None]:
    """Collect up to ``max_local`` rows with the highest ``frequency``; leave any others distributed."""
    priority = F.when(
        F.length("expression") <= _MAX_LOCAL_CHARS, F.col("frequency")
    ).otherwise(0)
    # Safe to collect: frequencies that sum to n have fewer than sqrt(2n) distinct values.
    histogram = sorted(ngrams_df.groupBy(priority).count().collect(), reverse=True)
    priorities, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    is_local = priority > int(priorities[counts.cumsum() > max_local].max(initial=0))
    local_table = (
        ngrams_df.filter(is_local).drop("frequency").toArrow().sort_by("expression")
    )
    num_remaining = int(counts.sum()) - len(local_table)
    if not num_remaining:
        return local_table, None
    remaining_df = ngrams_df.filter(~is_local).drop("frequency")
    return local_table, DistributedNgrams(
        remaining_df,
        _build_bloom_filter(remaining_df, min(num_remaining, _MAX_BLOOM_FILTER_LONGS)),
    )


def decode_bigrams(
    words: pa.Array, first_ids: np.ndarray, second_ids: np.ndarray
) -> pa.Array:
    """Build bigram strings from pairs of indices into ``words``."""
    return pc.binary_join_element_wise(
        words.take(first_ids), words.take(second_ids), " "
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, words.cast(pa.binary()).to_pylist()), np.uint64
    )


def bigram_hashes(first_hashes: np.ndarray, second_hashes: np.ndarray) -> np.ndarray:
    """Combine word hashes into bigram hashes without materializing the bigram strings."""
    return first_hashes * np.uint64(0x9E3779B97F4A7C15) + second_hashes


def _bit_positions(hashes: np.ndarray, num_longs: int) -> np.ndarray:
    return (hashes % np.uint64(64 * num_longs)).astype(np.int64)


def _build_bloom_filter(ngrams_df: DataFrame, num_longs: int) -> BloomFilter:
    def hash_to_bit_positions(ngrams: pa.Array) -> pa.Array:
        words = pc.split_pattern(ngrams, " ")
        hashes = word_hashes(words.flatten())
        offsets = words.offsets.to_numpy()
        first_hashes = hashes[offsets[:-1]]
        last_hashes = hashes[offsets[1:] - 1]
        ngram_hashes = np.where(
            np.diff(offsets) == 1,
            first_hashes,
            bigram_hashes(first_hashes, last_hashes),
        )
        return pa.array(_bit_positions(ngram_hashes, num_longs))

    bitmasks = (
        ngrams_df.select(
            F.arrow_udf(hash_to_bit_positions, "bigint")("expression").alias("bit")
        )
        .groupBy(F.shiftright("bit", 6).alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_longs, np.int64)
    bitset[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return BloomFilter(bitset)
