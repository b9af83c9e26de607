"""Post-load data quality and monitoring checks."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse import music
from silthouse.config import TableSpec
from silthouse.functions.times import timestamp_literal
from silthouse.music import read_archive, read_table
from silthouse.operators import quality
from silthouse.operators.extract import pending_count
from silthouse.operators.history import IS_CURRENT
from silthouse.operators.quality import ForeignKey, union_with_labels
from silthouse.plans.quarantine import quarantine_orphans
from silthouse.queries.history import user_history
from silthouse.sources.catalog import new_scratch_namespace


def row_counts_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user table's rows in the bronze, silver and gold layers."""
    bronze_count = read_archive(spark, data_dir, music.USERS).agg(
        F.count("*").alias("row_count")
    )
    silver_gold_counts = user_history(spark, data_dir).agg(
        F.count_if(IS_CURRENT).alias("Silver"), F.count("*").alias("Gold")
    )
    return union_with_labels({"Bronze": bronze_count}, "layer").union(
        silver_gold_counts.unpivot([], None, "layer", "row_count")
    )


def row_counts_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source table."""
    record_count = F.count("*").alias("record_count")
    return _run_check_per_table(
        spark, data_dir, music.TABLES, lambda spec, df: df.agg(record_count)
    )


def change_counts(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 10, 8)
) -> DataFrame:
    """Return one row with the number of users, artists and tracks changed after ``since``."""
    column_prefixes = {
        music.USERS: "user",
        music.ARTISTS: "artist",
        music.TRACKS: "track",
    }
    counts = _run_check_per_table(
        spark,
        data_dir,
        column_prefixes,
        lambda spec, df: pending_count(df, spec.watermark, since),
    )
    return counts.agg(
        *[
            F.sum(
                F.when(F.col("table_name") == spec.name, F.col("pending_rows"))
            ).alias(f"{prefix}_changes")
            for spec, prefix in column_prefixes.items()
        ]
    )


def recent_updates(
    spark: SparkSession, data_dir: str, now: datetime = music.SNAPSHOT_TIME
) -> DataFrame:
    """Count the users and artists updated no earlier than 24 hours before ``now``."""

    def count_recent_updates(spec: TableSpec, df: DataFrame) -> DataFrame:
        recent_df = df.filter(
            F.col(spec.watermark) >= timestamp_literal(now - timedelta(days=1))
        )
        return recent_df.agg(F.count("*").alias("recent_updates"))

    return _run_check_per_table(
        spark, data_dir, [music.USERS, music.ARTISTS], count_recent_updates
    )


def watermark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum watermark of each versioned source table."""

    def get_max_watermark(spec: TableSpec, df: DataFrame) -> DataFrame:
        return df.agg(F.max(spec.watermark).alias("max_watermark"))

    return _run_check_per_table(
        spark, data_dir, music.VERSIONED_TABLES, get_max_watermark
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily play count outliers against the prior two weeks (outages, duplicate loads)."""
    daily_volumes = quality.detect_volume_anomalies(
        read_table(spark, data_dir, "fact_stream"), "stream_timestamp"
    )
    return daily_volumes.withColumnsRenamed({"day": "play_date", "row_count": "plays"})


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the source tables."""
    return _run_check_per_table(
        spark, data_dir, music.TABLES, lambda spec, df: quality.null_counts(df)
    )


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per subscription type, flagging types that are not among the allowed plans."""
    users = read_table(spark, data_dir, "dim_user")
    counts = quality.domain_counts(users, "subscription_type", music.PLANS)
    return counts.withColumnRenamed("row_count", "user_count")


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a null or unmatched foreign key for each relationship in the star schema."""
    tables = {
        spec.name: read_table(spark, data_dir, spec.name) for spec in music.TABLES
    }

    def count_orphans(child: str, column: str, parent: str) -> DataFrame:
        counts = quality.orphan_counts(
            tables[child], ForeignKey(column, tables[parent])
        )
        return union_with_labels({parent: counts}, "parent_table")

    counts_by_child = {
        child: union_with_labels(
            {
                key: count_orphans(child, key, parent)
                for key, parent in foreign_keys.items()
            },
            "key_column",
        )
        for child, foreign_keys in music.FOREIGN_KEYS.items()
    }
    return union_with_labels(counts_by_child, "child_table")


def quarantine_orphan_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split plays into accepted and quarantine tables; return the quarantined rows with reasons."""
    foreign_keys = [
        ForeignKey(column, read_table(spark, data_dir, parent))
        for column, parent in music.FOREIGN_KEYS["fact_stream"].items()
    ]
    namespace = new_scratch_namespace(spark, "checked")
    accepted_table = f"{namespace.name}.plays"
    quarantine_table = f"{namespace.name}.quarantined_plays"
    plays = read_table(spark, data_dir, "fact_stream")
    quarantine_orphans(
        plays, foreign_keys, namespace / "plays", accepted_table, quarantine_table
    )
    return spark.table(quarantine_table)


def missed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between source and bronze that incremental extraction will never fix."""

    def audit_table(spec: TableSpec, source_df: DataFrame) -> DataFrame:
        archive = read_archive(spark, data_dir, spec)
        missed_df = quality.find_missed_rows(
            source_df, archive, spec.keys, spec.watermark
        )
        return missed_df.withColumnRenamed(spec.keys[0], "key_id")

    return _run_check_per_table(spark, data_dir, music.VERSIONED_TABLES, audit_table)


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, corrected, redelivered and stale plays in each load."""
    spec = music.PLAYS
    return quality.classify_deliveries(
        read_archive(spark, data_dir, spec), spec.keys, spec.watermark
    )


def _run_check_per_table(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec],
    check: Callable[[TableSpec, DataFrame], DataFrame],
) -> DataFrame:
    return union_with_labels(
        {
            spec.name: check(spec, read_table(spark, data_dir, spec.name))
            for spec in specs
        }
    )
