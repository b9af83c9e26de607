"""End-to-end warehouse pipeline runs."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse import music
from silthouse.config import TableSpec
from silthouse.functions.times import timestamp_literal
from silthouse.music import new_warehouse
from silthouse.operators.history import (
    END,
    IS_CURRENT,
    START,
    VALIDITY_COLUMNS,
    current_versions,
    key_metrics,
    versions_on_date,
)
from silthouse.operators.latest import latest_per_key
from silthouse.operators.quality import union_with_labels
from silthouse.operators.star import star_view
from silthouse.plans.audit import layer_counts
from silthouse.plans.warehouse import Warehouse
from silthouse.queries.views import business_view_parts

USER_EVENTS = TableSpec("events", "user_id", "ts", tie_order=("event_id", "event_type"))


def warehouse_initial_load(
    spark: SparkSession, data_dir: str, run_time: datetime = music.SNAPSHOT_TIME
) -> DataFrame:
    """Load all five source tables into an empty warehouse and return row counts per layer."""
    warehouse = new_warehouse(spark, music.TABLES, in_catalog=True)
    sources = music.sources_in(spark, data_dir)
    warehouse.run(sources, run_time)

    def summarize_load(spec: TableSpec) -> DataFrame:
        counts = layer_counts(warehouse, spec.name, sources[spec.name].rows)
        watermark = warehouse.watermarks.fetch(spec).value
        return counts.withColumn("stored_watermark", timestamp_literal(watermark))

    return union_with_labels({spec.name: summarize_load(spec) for spec in music.TABLES})


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from the archives in one pass and return the SCD2 versions."""
    warehouse = new_warehouse(spark, music.VERSIONED_TABLES, archives_in=data_dir)
    warehouse.rebuild()
    return union_with_labels(
        {music.ARCHIVES[t]: version_periods(warehouse, t) for t in warehouse.tables}
    )


def onboard_new_table(
    spark: SparkSession, data_dir: str, first_run_time: datetime = datetime(2024, 1, 16)
) -> DataFrame:
    """Onboard a table with a different schema using only its spec.

    Load it in two runs, then count current and expired versions per event type.
    """
    warehouse = new_warehouse(spark, [USER_EVENTS])
    sources = music.sources_in(spark, data_dir, [USER_EVENTS])
    warehouse.run(sources, run_time=first_run_time, until=first_run_time)
    warehouse.run(sources, run_time=music.SNAPSHOT_TIME)
    fallback_schema = f"event_type STRING, {IS_CURRENT} BOOLEAN"
    gold = warehouse.gold(USER_EVENTS.name).read_or_empty(fallback_schema)
    return gold.groupBy("event_type").agg(
        F.count_if(IS_CURRENT).alias("current_versions"),
        F.count_if(~F.col(IS_CURRENT)).alias("expired_versions"),
    )


def retire_deleted_keys(
    spark: SparkSession, data_dir: str, run_time: datetime = music.SNAPSHOT_TIME
) -> DataFrame:
    """Load the archives, expire keys deleted from the source, and return every key's state."""
    tables = music.VERSIONED_TABLES
    warehouse = new_warehouse(spark, tables, archives_in=data_dir)
    warehouse.rebuild()
    warehouse.retire(music.sources_in(spark, data_dir, tables), run_time)

    def get_key_states(spec: TableSpec) -> DataFrame:
        latest_versions = latest_per_key(
            version_periods(warehouse, spec.name), ["key_id"], [START]
        )
        silver = warehouse.silver(spec.name).read_or_empty(f"{spec.keys[0]} BIGINT")
        silver_keys = silver.select(*spec.keys, F.lit(True))
        return latest_versions.join(
            silver_keys.toDF("key_id", "held"), "key_id", "left"
        ).select("key_id", F.isnotnull("held").alias("in_silver"), IS_CURRENT, END)

    return union_with_labels({spec.name: get_key_states(spec) for spec in tables})


def report_from_stored_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users, tracks and plays, then run ``listener_report`` on the persisted tables."""
    tables = [
        music.USERS,
        *(replace(spec, history=False) for spec in (music.TRACKS, music.PLAYS)),
    ]
    warehouse = new_warehouse(spark, tables, archives_in=data_dir, in_catalog=True)
    warehouse.refresh()
    return listener_report(
        spark, warehouse.catalog, date(2025, 10, 7), music.SNAPSHOT_TIME.date()
    )


def listener_report(
    spark: SparkSession, catalog: str, as_of_date: date, today: date
) -> DataFrame:
    """Build a per-user report from a persisted warehouse.

    It includes the current name, plan history, versions valid on ``as_of_date`` and play metrics.
    """
    keys = list(music.USERS.keys)
    versions = spark.table(f"{catalog}_gold.dim_user")
    plans = F.sort_array(F.collect_list(F.struct(START, "subscription_type")))[
        "subscription_type"
    ]
    metrics = key_metrics(
        versions, keys, today, F.array_join(plans, ",", "").alias("plan_history")
    )
    as_of_counts = (
        versions_on_date(versions, as_of_date)
        .groupBy(keys)
        .agg(F.count("*").alias("versions_on_date"))
    )
    play_metrics = (
        star_view(spark, business_view_parts(f"{catalog}_silver"))
        .groupBy(keys)
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("track_name").alias("track_names"),
        )
    )
    for df in (
        current_versions(versions).select(*keys, "user_name"),
        as_of_counts,
        play_metrics,
    ):
        metrics = metrics.join(df, keys, "left")
    return metrics.fillna(0, ["versions_on_date", "plays", "track_names"]).select(
        *keys,
        "user_name",
        "versions",
        "plan_history",
        "versions_on_date",
        (F.col("days") / F.col("versions")).alias("avg_version_days"),
        "plays",
        "track_names",
    )


def version_periods(warehouse: Warehouse, name: str) -> DataFrame:
    """Return a gold table's versions in a common schema: key, watermark and validity columns."""
    key = warehouse.tables[name].keys[0]
    watermark = warehouse.tables[name].watermark
    timestamp_fields = ", ".join(
        f"{column} TIMESTAMP_NTZ" for column in (watermark, START, END)
    )
    gold = warehouse.gold(name).read_or_empty(
        f"{key} BIGINT, {IS_CURRENT} BOOLEAN, {timestamp_fields}"
    )
    return gold.select(
        F.col(key).alias("key_id"),
        F.col(watermark).alias("watermark"),
        *VALIDITY_COLUMNS,
    )
