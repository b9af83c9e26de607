"""Bloom filter cascade for exact membership tests over a known universe of keys.

The first filter holds the member keys, the second holds the first filter's false positives, the
third holds the members that pass the second, and so on until no false positives remain (Larisch
et al., "CRLite", 2017). A key is a member if it passes an odd number of consecutive filters.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from silthouse.llm.tasks import map_column, map_partitions
from silthouse.session import materialize_measured
from silthouse.sources.folders import Folder

# A false positive rate of 0.5 would minimize size, but needs 4x the levels, each a Spark job.
MAX_ERROR_RATE = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored in 64-bit ``words``, with ``hashes`` hash functions set by ``seed``."""

    words: np.ndarray
    hashes: int
    seed: int

    def contains(self, keys: pa.Array) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for word_index, bit_mask in _bit_positions(
            keys, len(self.words), self.hashes, self.seed
        ):
            found &= self.words[word_index] & bit_mask != 0
        return found


@dataclass(frozen=True)
class BloomFilterCascade:
    levels: Sequence[BloomFilter]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test membership. Exact for keys in the universe; other keys may be false positives."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.contains(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, temp_dir: Folder
) -> BloomFilterCascade:
    """Build a cascade from two DataFrames with a non-null string ``key`` column.

    The cascade uses about ``1.44 * log2(universe / members) + 13`` bits per member. The universe
    may contain duplicates and is only scanned. Only keys that pass a filter are shuffled, and there
    are about as many of those as there are members.
    """
    levels = []
    included_df, excluded_df = members_df, universe_df
    included_count = members_df.count()
    excluded_count = universe_df.count()
    while included_count:
        error_rate = min(MAX_ERROR_RATE, included_count / max(excluded_count, 1))
        levels.append(
            _build_filter(included_df, included_count, error_rate, seed=len(levels))
        )
        false_positives_df, false_positive_count = _find_false_positives(
            levels[-1], included_df, excluded_df, temp_dir
        )
        included_df, excluded_df = false_positives_df, included_df
        included_count, excluded_count = false_positive_count, included_count
    return BloomFilterCascade(levels)


def _build_filter(
    keys: DataFrame, key_count: int, error_rate: float, seed: int
) -> BloomFilter:
    num_hashes = math.ceil(-math.log2(error_rate))
    num_words = math.ceil(key_count * num_hashes / math.log(2) / 64)
    set_bits = partial(_set_bits, size=num_words, hashes=num_hashes, seed=seed)
    merged = (
        map_partitions(keys, set_bits, "word LONG, bits LONG")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return BloomFilter(words, num_hashes, seed)


def _find_false_positives(
    bloom_filter: BloomFilter,
    members_df: DataFrame,
    candidates_df: DataFrame,
    temp_dir: Folder,
) -> tuple[DataFrame, int]:
    """Return the distinct non-member keys that pass the filter, and their count."""
    broadcast_filter = candidates_df.sparkSession.sparkContext.broadcast(bloom_filter)
    passes_filter = map_column(
        lambda keys: pa.array(broadcast_filter.value.contains(keys)), "boolean", "key"
    )
    false_positives_df = (
        candidates_df.filter(passes_filter)
        .distinct()
        .join(members_df, "key", "left_anti")
    )
    false_positives_df, metrics = materialize_measured(
        false_positives_df, temp_dir, keys=F.count("*")
    )
    broadcast_filter.unpersist()
    return false_positives_df, metrics["keys"]


def _set_bits(batches: Iterator[pa.RecordBatch], size: int, hashes: int, seed: int):
    for batch in batches:
        for word_index, bit_mask in _bit_positions(batch["key"], size, hashes, seed):
            yield {"word": word_index, "bits": bit_mask}


def _bit_positions(
    keys: pa.Array, size: int, hashes: int, seed: int
) -> Iterator[tuple]:
    """Yield the word indices and bit masks of all keys, once per hash function."""
    digests = (
        xxh3_64_intdigest(key, seed) for key in keys.cast(pa.binary()).to_pylist()
    )
    state = np.fromiter(digests, np.uint64, len(keys))
    for _ in range(hashes):
        position = (state % np.uint64(size * 64)).astype(np.int64)
        yield position >> 6, np.int64(1) << (position & 63)
        state = (state ^ (state >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
