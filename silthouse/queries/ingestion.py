"""Extraction from the source tables into bronze."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silthouse import music
from silthouse.config import LOADED_AT, TableSpec
from silthouse.functions.times import timestamp_literal
from silthouse.music import new_warehouse, read_archive, read_table
from silthouse.operators import conform, extract
from silthouse.operators.quality import load_inventory, union_with_labels
from silthouse.plans.ingest import IngestResult, ingest_table
from silthouse.plans.warehouse import Warehouse
from silthouse.session import run_concurrently
from silthouse.sources.bronze import read_bronze
from silthouse.sources.systems import DataFrameSource, ParquetSource

TRACK_FEED_TYPES = "duration_sec INT, release_date DATE, updated_at TIMESTAMP_NTZ"


def seed_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed and advance all five watermarks, then reset the plays watermark for a full reload.

    Returns the watermark table, with the number of rows pending for each table's next ingestion.
    """
    warehouse = new_warehouse(spark, music.TABLES)
    sources = {
        spec.name: read_table(spark, data_dir, spec.name) for spec in music.TABLES
    }
    bootstrap_from_extracts(warehouse, sources)
    watermark_store = warehouse.watermarks
    watermark_store.seed([music.PLAYS])
    pending_counts = {
        name: extract.pending_count(
            sources[name], spec.watermark, watermark_store.fetch(spec).value
        )
        for name, spec in warehouse.tables.items()
    }
    watermarks = watermark_store.read()
    return watermarks.join(union_with_labels(pending_counts), "table_name").select(
        *watermarks.columns, "pending_rows"
    )


def ingest_source_to_bronze(
    spark: SparkSession, data_dir: str, run_time: datetime = music.SNAPSHOT_TIME
) -> DataFrame:
    """Ingest each source table's changes since its last archived extract and return a summary."""
    warehouse = new_warehouse(spark, music.TABLES)
    bootstrap_from_extracts(
        warehouse,
        {spec.name: read_archive(spark, data_dir, spec) for spec in music.TABLES},
    )
    sources = music.sources_in(spark, data_dir)

    def summarize_ingestion(result: IngestResult) -> DataFrame:
        stored_watermark = warehouse.watermarks.fetch(
            warehouse.tables[result.table]
        ).value
        return _landed_rows(result, sources[result.table].rows).agg(
            timestamp_literal(result.old_watermark).alias("old_watermark"),
            timestamp_literal(result.new_watermark).alias("new_watermark"),
            F.count("*").alias("rows_landed"),
            F.lit(result.batch_name).cast("string").alias("batch_name"),
            timestamp_literal(stored_watermark).alias("stored_watermark"),
        )

    return union_with_labels(
        {
            result.table: summarize_ingestion(result)
            for result in warehouse.ingest(sources, run_time)
        }
    )


def lookback_extract(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = timedelta(hours=72),
    run_time: datetime = music.SNAPSHOT_TIME,
) -> DataFrame:
    """Ingest new plays and late-arriving ones within the lookback window, flagging the latter."""
    spec = replace(music.PLAYS, lookback=lookback, lookups=())
    source = ParquetSource(music.table_path(spark, data_dir, spec.name))
    archive = read_archive(spark, data_dir, spec)
    warehouse = new_warehouse(spark, [spec])
    bootstrap_from_extracts(warehouse, {spec.name: archive})
    bronze = warehouse.bronze(spec.name)
    result = ingest_table(
        spec, source, warehouse.watermarks, bronze, run_time, archive=archive
    )
    is_late = ~extract.in_window(spec.watermark, result.old_watermark)
    return _landed_rows(result, source.rows).withColumn("is_late", is_late)


def changed_users_since(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 10, 8)
) -> DataFrame:
    """Return the users updated after ``since``, newest first."""
    users = read_table(spark, data_dir, "dim_user")
    subscriptions = users.select("user_id", "subscription_type", "updated_at")
    return extract.changed_since(subscriptions, "updated_at", since)


def new_artists_above_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists above the maximum ingested key, even if their watermark is incorrect."""
    artists = read_table(spark, data_dir, "dim_artist").select(
        "artist_id", "artist_name", "genre"
    )
    archive = read_archive(spark, data_dir, music.ARTISTS)
    return extract.filter_above_max_key(artists, archive, "artist_id")


def bronze_load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct key count and watermark range per archive and load."""
    return union_with_labels(
        {
            music.ARCHIVES[spec.name]: load_inventory(
                read_archive(spark, data_dir, spec), spec.keys, spec.watermark
            )
            for spec in music.TABLES
        }
    )


def rescue_malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the string columns of the secondary track feed, rescuing malformed values as JSON."""
    expected_schema = StructType.fromDDL(TRACK_FEED_TYPES)
    feed = read_table(spark, data_dir, "track_feed").select(
        "track_id", LOADED_AT, *expected_schema.names
    )
    return conform.cast_with_rescue(feed.distinct(), expected_schema)


def bootstrap_from_extracts(
    warehouse: Warehouse, extracts: dict[str, DataFrame]
) -> None:
    """Initialize a warehouse and advance its watermarks to resume after existing extracts."""

    def advance_watermark(spec: TableSpec) -> None:
        high_watermark = DataFrameSource(extracts[spec.name]).high_watermark(
            spec.watermark
        )
        warehouse.watermarks.advance(spec, high_watermark)

    warehouse.set_up()
    run_concurrently(warehouse.spark, advance_watermark, warehouse.tables.values())


def _landed_rows(result: IngestResult, source_df: DataFrame) -> DataFrame:
    return (
        read_bronze(result.batch).drop(LOADED_AT)
        if result.batch
        else source_df.limit(0)
    )
