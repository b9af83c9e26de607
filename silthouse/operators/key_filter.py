"""Pre-filter by key to avoid shuffling rows that a join or window cannot affect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silthouse.functions.comparison import quote_identifier
from silthouse.operators.latest import latest_per_key
from silthouse.operators.skew import MAX_BROADCAST_KEYS, fits_broadcast
from silthouse.session import materialize_measured
from silthouse.sources.folders import Folder

# Each key sets four bits of one 64-bit word, giving a false positive rate of about 0.5%.
KEYS_PER_WORD = 4


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str], num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``other`` and rows whose key definitely is not.

    Probes a broadcast Bloom filter, sized for ``num_keys`` up to a cap, without shuffling ``df``.
    There are no false negatives, so joining the candidates gives exact results; exceeding the cap
    only adds false positives. If ``df`` is small enough to broadcast, every row is a candidate.
    """
    if fits_broadcast(df):
        return df, df.limit(0)
    hash_sql = _key_hash_sql(df, other, keys)
    num_words = min(num_keys // KEYS_PER_WORD + 1, MAX_BROADCAST_KEYS)
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 24), {num_words})")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & 63))" for n in (0, 6, 12, 18)
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.expr(f"(({mask_sql}) & ~nvl(_bits, 0L)) = 0")
    return probed.filter(may_match).drop("_word", "_bits"), probed.filter(
        ~may_match
    ).drop("_word", "_bits")


def join_sparse(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on shared key columns, skipping the shuffle for most unmatched rows."""
    other, metrics = materialize_measured(other, keys=F.count("*"))
    candidates, unmatched = split_by_bloom_filter(df, other, keys, metrics["keys"])
    return candidates.join(other, list(keys), "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], scratch: Folder
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be duplicated and rows whose key is unique.

    The check shuffles only the keys, and only the candidates need a window over the key.
    """
    if fits_broadcast(df):
        return df, df.limit(0)
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    duplicate_keys, metrics = materialize_measured(
        key_counts.filter("_rows > 1"), scratch, keys=F.count("*")
    )
    return split_by_bloom_filter(df, duplicate_keys, keys, metrics["keys"])


def deduplicate_sparse(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], scratch: Folder
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, without shuffling rows known to have a unique key."""
    candidates, unique_rows = split_duplicate_candidates(df, keys, scratch)
    return latest_per_key(candidates, keys, order_by).union(unique_rows)


def _key_hash_sql(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes equal keys identically, skipping nested and collated columns."""
    common_dtypes = (
        df.select(*map(quote_identifier, keys))
        .union(other.select(*map(quote_identifier, keys)))
        .dtypes
    )
    hashable = [
        (name, dtype)
        for name, dtype in common_dtypes
        if "collate" not in dtype and "<" not in dtype
    ]
    return f"xxhash64({', '.join(f'CAST({quote_identifier(name)} AS {dtype})' for name, dtype in hashable) or 0})"
