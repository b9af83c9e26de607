"""Data skew mitigation: key salting for joins and range bucketing for ordered operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silthouse.functions.comparison import quote_identifier
from silthouse.session import materialize

SALT = "_salt"

# A share is a unit of work much smaller than a shuffle partition, so partition sizes even out.
SHARES_PER_PARTITION = 16
MAX_SHARES = 8192
# With this many hash buckets per share, replicating hot buckets grows a dimension by at most 1/16.
BUCKETS_PER_SHARE = 32
ROWS_PER_BOUNDARY = 8
# At eight bytes per key, this limits a broadcast to a few tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000


def broadcast_if_small(keys: DataFrame, num_keys: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of 64-bit keys if ``num_keys`` is within the limit."""
    return F.broadcast(keys) if num_keys <= MAX_BROADCAST_KEYS else keys


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_bytes <= threshold


def salt_dimension(
    facts: DataFrame, dimension: DataFrame, fact_key: str, dimension_key: str
) -> tuple[DataFrame, Column]:
    """Return the salted dimension and a join condition that matches each fact to one replica.

    A dimension within Spark's broadcast threshold is returned unchanged, as the facts are then not
    shuffled. Otherwise a scan of the key column counts the facts per hash bucket. A bucket larger
    than one share is salted across as many tasks as it needs, and only its rows are replicated.

    Keys are given as ``alias.column``. A fact's salt is a hash of its first column, which should be
    its primary key, so partitioning is deterministic across task retries.
    """
    if fits_broadcast(dimension):
        return dimension, F.lit(True)
    # A nested key field may be nullable on one side only, and a cast cannot make it non-nullable.
    num_shares = _share_count(facts)
    key_type = facts.select(fact_key).schema.toNullable()[0].dataType

    def hash_bucket(key: str) -> Column:
        return F.pmod(
            F.xxhash64(F.col(key).try_cast(key_type)),
            F.lit(num_shares * BUCKETS_PER_SHARE),
        )

    hot_buckets = _buckets_by_salt_factor(
        facts.select(hash_bucket(fact_key).alias("bucket")), num_shares
    )

    def salt_factor(key: str) -> Column:
        cases = [
            F.when(hash_bucket(key).isin(buckets), factor)
            for factor, buckets in hot_buckets.items()
        ]
        return F.coalesce(*cases, F.lit(1))

    primary_key = f"{fact_key.partition('.')[0]}.{quote_identifier(facts.columns[0])}"
    salt_values = F.explode(F.sequence(F.lit(0), salt_factor(dimension_key) - 1))
    salt_condition = F.pmod(F.hash(primary_key), salt_factor(fact_key)) == F.col(SALT)
    return dimension.withColumn(SALT, salt_values), salt_condition


def with_range_bucket(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str,
    num_buckets: int | None = None,
    unjoined: DataFrame | None = None,
) -> DataFrame:
    """Add a bucket ID below ``num_buckets`` that splits rows into even ranges of ``order_cols``.

    As in range partitioning, boundaries are estimated by sampling, from ``unjoined`` if given.
    They affect only how work is distributed, never the result.
    """
    num_buckets = num_buckets or _share_count(df)
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    boundaries = _range_boundaries(
        (df if unjoined is None else unjoined).select(sort_key.alias("value")),
        num_buckets,
    )
    # Binary search with one projection per bit, since projections use codegen and lambdas do not.
    df = df.withColumns({"_value": sort_key, name: F.lit(0)})
    bucket = F.col(name)
    for bit in (2**power for power in reversed(range((num_buckets - 1).bit_length()))):
        is_above = F.get(boundaries.scalar(), bucket.bitwiseOR(bit - 1)) < F.col(
            "_value"
        )
        df = df.withColumn(name, bucket.bitwiseOR(F.when(is_above, bit).otherwise(0)))
    return df.drop("_value")


def _range_boundaries(values: DataFrame, num_buckets: int) -> DataFrame:
    """Return a single row with the sorted array of bucket boundaries, estimated from a sample."""
    fraction = min(1.0, ROWS_PER_BOUNDARY * num_buckets / max(values.count(), 1))
    sample = values.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list("value")).alias("all")
    )
    boundaries_sql = f"transform(sequence(1, {num_buckets - 1}), n -> get(all, int(n / {num_buckets} * size(all))))"
    return materialize(sample.select(F.expr(boundaries_sql).alias("cuts")))


def _share_count(df: DataFrame) -> int:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(SHARES_PER_PARTITION * num_partitions, MAX_SHARES)


def _buckets_by_salt_factor(
    buckets: DataFrame, num_shares: int
) -> dict[int, list[int]]:
    """Group buckets larger than one share (at most ``num_shares``) by power-of-two salt factor."""
    bucket_counts = buckets.groupBy("bucket").count()
    load_factor = (
        F.col("count") / bucket_counts.agg(F.sum("count")).scalar() * num_shares
    )
    salt_factor = F.pow(F.lit(2), F.ceil(F.log2("fill"))).cast("int")
    hot_buckets = bucket_counts.withColumn("fill", load_factor).filter("fill > 1")
    return dict(
        hot_buckets.groupBy(salt_factor).agg(F.collect_list("bucket")).collect()
    )
