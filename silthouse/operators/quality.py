"""Data-quality checks and load monitoring."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silthouse.config import LOADED_AT
from silthouse.functions.comparison import concat_matching_names, quote_identifier
from silthouse.operators.calendar import build_date_range
from silthouse.operators.extract import watermark_to_timestamp, max_watermark
from silthouse.operators.latest import latest_per_key
from silthouse.operators.merge import ABSENT, INSERT, UNCHANGED, compare_snapshots
from silthouse.operators.star import join_dimension
from silthouse.session import run_concurrently, materialize


class ForeignKey(NamedTuple):
    """A child column whose values must occur in the parent's column of the same name."""

    column: str
    parent: DataFrame


def union_with_labels(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's name as ``label_col``."""
    labelled = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, using a single scan."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(quote_identifier(name))).alias("null_count"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def domain_counts(df: DataFrame, column: str, allowed_values: Sequence) -> DataFrame:
    """Count rows per distinct value and flag whether it exactly matches an allowed value."""
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        "is_allowed", F.col(column).isin(*allowed_values).eqNullSafe(True)
    )


def orphan_counts(child: DataFrame, key: ForeignKey) -> DataFrame:
    """Return one row counting all child rows and those with a null or unmatched foreign key."""
    value_counts = child.groupBy(key.column).agg(F.count("*").alias("uses"))
    parent_keys = (
        key.parent.select(key.column).distinct().withColumn("known", F.lit(True))
    )
    return value_counts.join(parent_keys, key.column, "left").agg(
        F.zeroifnull(F.sum("uses")).alias("child_rows"),
        F.zeroifnull(F.sum(F.when(F.col("known").isNull(), F.col("uses")))).alias(
            "orphan_rows"
        ),
    )


def flag_foreign_key_violations(
    child: DataFrame, keys: Sequence[ForeignKey]
) -> DataFrame:
    """Add ``broken_columns``, listing null or unmatched foreign keys, or null if there are none.

    Joins against the orphan keys rather than the parent tables. These are usually few enough for
    Spark to broadcast regardless of parent size, which avoids shuffling the child.
    """

    def find_orphan_keys(key: ForeignKey) -> DataFrame:
        child_keys = child.select(key.column).distinct()
        return materialize(child_keys.join(key.parent, key.column, "left_anti"))

    df, violations = child, {}
    for key, orphan_keys in zip(
        keys, run_concurrently(child.sparkSession, find_orphan_keys, keys)
    ):
        flag_col = f"_{key.column}_unknown"
        flagged = orphan_keys.withColumn(flag_col, F.lit(True))
        df = join_dimension(df, flagged, key.column, unjoined=child)
        violations[key.column] = F.col(key.column).isNull() | F.col(flag_col)
    return df.select(
        *child.columns, concat_matching_names(violations).alias("broken_columns")
    )


def load_inventory(
    bronze: DataFrame, keys: Sequence[str], watermark_col: str
) -> DataFrame:
    """Return the row count, distinct key count and watermark range of each load."""
    per_key = bronze.groupBy(LOADED_AT, *keys).agg(
        F.count("*").alias("copies"),
        F.min(watermark_to_timestamp(watermark_col)).alias("least"),
        F.max(watermark_to_timestamp(watermark_col)).alias("greatest"),
    )
    return per_key.groupBy(LOADED_AT).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.min("least").alias("min_watermark"),
        F.max("greatest").alias("max_watermark"),
    )


def classify_deliveries(
    bronze: DataFrame, keys: Sequence[str], watermark_col: str
) -> DataFrame:
    """Count new, newer, repeated and stale keys per load, using each key's prior high watermark."""
    by_load = Window.partitionBy(*keys).orderBy(LOADED_AT)
    prior_loads = by_load.rowsBetween(Window.unboundedPreceding, -1)
    return (
        bronze.groupBy(LOADED_AT, *keys)
        .agg(F.count("*").alias("copies"), F.max(watermark_col).alias("mark"))
        .withColumn("seen", F.max("mark").over(prior_loads))
        .groupBy(LOADED_AT)
        .agg(
            F.sum("copies").alias("rows_read"),
            (F.sum("copies") - F.count("*")).alias("extra_copies"),
            F.expr("count_if(seen IS NULL)").alias("new_keys"),
            F.expr("count_if(mark > seen)").alias("newer_rows"),
            F.expr("count_if(mark = seen)").alias("repeated_rows"),
            F.expr("count_if(mark < seen)").alias("stale_rows"),
        )
    )


def find_missed_rows(
    source: DataFrame, bronze: DataFrame, keys: Sequence[str], watermark_col: str
) -> DataFrame:
    """Return keys that differ between source and bronze and that no later extract will pick up.

    ``problem`` is the first match among ``deleted``, ``null_watermark``, ``never_landed`` and
    ``differs``. Rows above bronze's high watermark are still pending and are excluded.
    """
    latest_bronze = latest_per_key(bronze, keys, [LOADED_AT]).drop(LOADED_AT)
    is_pending = (
        watermark_to_timestamp(watermark_col)
        > bronze.agg(max_watermark(watermark_col)).scalar()
    )
    change = F.col("change_type")
    problem = (
        F.when(change == ABSENT, "deleted")
        .when(F.col(watermark_col).isNull(), "null_watermark")
        .when(change == INSERT, "never_landed")
        .otherwise("differs")
    )
    return (
        compare_snapshots(latest_bronze, source, keys)
        .filter((change != UNCHANGED) & ~is_pending.eqNullSafe(True))
        .select(*keys, problem.alias("problem"))
    )


def detect_volume_anomalies(
    df: DataFrame, time_col: str, baseline_days: int = 14, z_threshold: int = 3
) -> DataFrame:
    """Count rows per day, including empty days, and flag outliers against a trailing baseline.

    Each daily count is exploded to the days whose baseline includes it, avoiding an unpartitioned
    window. The z-score test uses integer arithmetic, so it is exact at the threshold.
    """
    days = df.select(F.col(time_col).cast("date").alias("day")).filter(
        "day IS NOT NULL"
    )
    daily_counts = materialize(days.groupBy("day").agg(F.count("*").alias("volume")))
    volume = F.zeroifnull("volume").cast("decimal(17,0)")
    age = F.col("age")
    rolling_sums = (
        build_date_range(daily_counts, "day")
        .join(daily_counts, "day", "left")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            F.max(F.when(age == 0, volume)).alias("own"),
            F.max(age).alias("days_before"),
            F.sum(F.when(age > 0, volume)).alias("total"),
            F.sum(F.when(age > 0, volume * volume)).alias("squares"),
        )
        .filter("own IS NOT NULL")
    )
    n = baseline_days
    total = F.when(F.col("days_before") == n, F.col("total"))
    scaled_variance = n * F.col("squares") - total * total
    scaled_deviation = n * F.col("own") - total
    return rolling_sums.select(
        "day",
        F.col("own").cast("long").alias("row_count"),
        (total.cast("double") / n).alias("baseline_mean"),
        F.sqrt(scaled_variance.cast("double") / (n * (n - 1))).alias("baseline_stddev"),
        (
            (n - 1) * scaled_deviation * scaled_deviation
            > z_threshold**2 * n * scaled_variance
        )
        .eqNullSafe(True)
        .alias("is_anomaly"),
    )
