"""Jobs that load the archived extracts through silver into SCD Type 2 gold tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from silthouse import music
from silthouse.config import HASH_DIFF, INGESTED_AT, TableSpec
from silthouse.functions.cleaning import drop_columns
from silthouse.operators.history import VALIDITY_COLUMNS
from silthouse.operators.quality import union_with_labels
from silthouse.plans.gold import version_log

CATCH_UP_RUNS = (
    datetime(2025, 9, 1),
    datetime(2025, 10, 2),
    datetime(2025, 10, 3),
    datetime(2025, 10, 10),
)

LAST_TRACK_PER_DEVICE = TableSpec(
    music.PLAYS.name,
    keys="user_id, device_type",
    watermark="stream_timestamp",
    tie_order=("stream_id",),
    rules=(drop_columns("date_key", "listen_duration"),),
    fingerprint=False,
    tracked=("track_id",),
)


def gold_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run silver and gold for the four versioned tables and return gold metrics for each load."""
    tables = music.VERSIONED_TABLES
    warehouse = music.new_warehouse(
        spark, tables, archives_in=data_dir, in_catalog=True
    )
    warehouse.refresh()
    return union_with_labels(
        {
            music.ARCHIVES[name]: version_log(
                warehouse.silver(name), warehouse.gold(name)
            )
            for name in warehouse.tables
        }
    )


def gold_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user, with surrogate keys and validity periods."""
    return _load_and_read_gold(spark, data_dir, music.USERS)


def gold_artist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each artist, with surrogate keys and validity periods."""
    return _load_and_read_gold(spark, data_dir, music.ARTISTS)


def gold_track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each track, including changes of artist and duration bucket."""
    return _load_and_read_gold(spark, data_dir, music.TRACKS)


def gold_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each play, so that corrections can be audited."""
    return _load_and_read_gold(
        spark, data_dir, music.PLAYS, [replace(music.TRACKS, history=False)]
    )


def history_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of the last track played per user and device, a nullable composite key."""
    spec = LAST_TRACK_PER_DEVICE
    return _load_and_read_gold(spark, data_dir, spec).select(
        *spec.keys, *spec.tracked, *VALIDITY_COLUMNS
    )


def history_with_table_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user history in event time, ignoring out-of-order rows and timestamp-only updates."""
    spec = replace(
        music.USERS, ignore=("updated_at",), refuse_older=True, source_time=True
    )
    return _load_and_read_gold(spark, data_dir, spec).drop("dimuser_sk", HASH_DIFF)


def gold_catch_up_load(
    spark: SparkSession, data_dir: str, gold_runs: Sequence[datetime] = CATCH_UP_RUNS
) -> DataFrame:
    """Return user history when gold runs less often than silver.

    Each run applies the pending changes from silver's snapshot at its run time. Versions start at
    the run time, and changes overwritten between two runs are not captured.
    """
    warehouse = music.new_warehouse(spark, [music.USERS], archives_in=data_dir)
    warehouse.refresh(with_gold=False)
    for run_time in gold_runs:
        warehouse.catch_up_gold(run_time)
    return (
        warehouse.gold(music.USERS.name)
        .read()
        .drop("dimuser_sk", HASH_DIFF, INGESTED_AT)
    )


def _load_and_read_gold(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    dimensions: Sequence[TableSpec] = (),
) -> DataFrame:
    warehouse = music.new_warehouse(spark, [*dimensions, spec], archives_in=data_dir)
    warehouse.refresh()
    return warehouse.gold(spec.name).read()
