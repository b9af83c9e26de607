"""Exact per-group quantiles of a 32-bit integer column, computed from a histogram.

With few groups, ``percentile_approx`` sends a digest from every input task to one task per group.
Per-value counts can instead be aggregated in parallel across all tasks, and give exact results.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silthouse.operators.merge import join_on_keys

# Cumulative sums run separately over the high and low 16 bits, so no window exceeds 2^16 rows.
_BLOCK_BITS = 16


def integer_quantiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the ``count`` of non-null values and their nearest-rank percentiles for each group."""
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .count()
        .withColumn("_block", F.shiftright(value_col, _BLOCK_BITS))
    )
    group_window = Window.partitionBy(group_col)
    block_window = Window.partitionBy(group_col, "_block").orderBy(value_col)
    block_counts = (
        histogram.groupBy(group_col, "_block")
        .agg(F.sum("count").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_block")) - F.col("_size"),
        )
        .withColumn("_total", F.sum("_size").over(group_window))
    )
    value_counts = histogram.withColumn("_within", F.sum("count").over(block_window))
    scaled_cum_count = 100 * (F.col("_before") + F.col("_within"))
    quantiles = [
        F.min(
            F.when(scaled_cum_count >= percentile * F.col("_total"), F.col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        join_on_keys(value_counts, block_counts, [group_col, "_block"], "inner")
        .groupBy(f"old.{group_col}")
        .agg(F.sum("count").alias("count"), *quantiles)
    )
