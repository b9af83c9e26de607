"""Specs for the five tables of the music-listening star schema, and data folder helpers.

A data folder has one Parquet file or folder per table, named ``<table>.parquet``. Each source table
also has an *archive* there, ``bronze_*``, with all earlier extracts tagged with ``loaded_at``.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from silthouse.config import Lookup, TableSpec, WriteMode
from silthouse.functions.cleaning import bucketize, replace_pattern, upper_case
from silthouse.plans.warehouse import Warehouse
from silthouse.session import new_scratch_folder
from silthouse.sources.folders import Folder
from silthouse.sources.systems import ParquetSource

# Available subscription plans.
PLANS = ("Free", "Premium", "Family")

# Snapshot time of a data folder's source tables; jobs use it as their default current time.
SNAPSHOT_TIME = datetime(2025, 10, 10, 2)


def add_duration_flag(tracks: DataFrame) -> DataFrame:
    """Bucket track durations: ``low`` up to 150 seconds, ``high`` from 300 seconds or if null."""
    return tracks.withColumn(
        "duration_flag", bucketize("duration_sec", low_up_to=150, high_from=300)
    )


USERS = TableSpec("dim_user", "user_id", "updated_at", rules=(upper_case("user_name"),))
ARTISTS = TableSpec(
    "dim_artist", "artist_id", "updated_at", rules=(upper_case("artist_name"),)
)
TRACKS = TableSpec(
    "dim_track",
    "track_id",
    "updated_at",
    rules=(add_duration_flag, replace_pattern("track_name", "-", " ")),
)
DATES = TableSpec(
    "dim_date", "date_key", "cal_date", mode=WriteMode.APPEND, history=False
)
TRACK_ARTIST = Lookup(
    TRACKS.name, on="track_id", column="artist_id", data_type="bigint"
)
PLAYS = TableSpec(
    "fact_stream",
    "stream_id",
    "stream_timestamp",
    lookups=(TRACK_ARTIST,),
    after=(USERS.name, ARTISTS.name, TRACKS.name, DATES.name),
)

# Plays as delivered by the source, without the artist lookup, fingerprint or history.
RAW_PLAYS = replace(PLAYS, lookups=(), fingerprint=False, history=False)

TABLES = (USERS, ARTISTS, TRACKS, DATES, PLAYS)
VERSIONED_TABLES = tuple(spec for spec in TABLES if spec.history)

# Child table -> foreign key column -> parent table. The source does not enforce these constraints.
FOREIGN_KEYS = {
    TRACKS.name: {"artist_id": ARTISTS.name},
    PLAYS.name: {
        "user_id": USERS.name,
        "track_id": TRACKS.name,
        "date_key": DATES.name,
    },
}

ARCHIVES = {
    USERS.name: "bronze_user",
    ARTISTS.name: "bronze_artist",
    TRACKS.name: "bronze_track",
    DATES.name: "bronze_date",
    PLAYS.name: "bronze_stream",
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, data_dir, name).path)


def read_archive(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVES[spec.name])


def sources_in(
    spark: SparkSession, data_dir: str, tables: Sequence[TableSpec] = TABLES
) -> dict[str, ParquetSource]:
    """Return a data folder's tables as ingestion sources, keyed by table name."""
    return {
        spec.name: ParquetSource(table_path(spark, data_dir, spec.name))
        for spec in tables
    }


def new_warehouse(
    spark: SparkSession,
    tables: Sequence[TableSpec],
    archives_in: str | None = None,
    in_catalog: bool = False,
) -> Warehouse:
    """Create an empty warehouse in the shared folder, optionally using archives as bronze."""
    root = new_scratch_folder(spark, "warehouse")
    archived_tables = tables if archives_in else ()
    bronze_paths = {
        t.name: table_path(spark, archives_in, ARCHIVES[t.name]).path
        for t in archived_tables
    }
    return Warehouse(
        spark, root.path, tables, root.name if in_catalog else None, bronze_paths
    )
