"""Historical and point-in-time queries over SCD Type 2 history built from archives in one pass."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silthouse import music
from silthouse.config import LOADED_AT, TableSpec
from silthouse.functions.times import month_start
from silthouse.music import read_archive, read_table
from silthouse.operators import history
from silthouse.operators.history import (
    END,
    IS_CURRENT,
    START,
    VALIDITY_COLUMNS,
    build_history,
)
from silthouse.operators.latest import latest_per_key
from silthouse.operators.numbering import number_in_key_order
from silthouse.operators.star import join_as_of, join_dimension, join_histories
from silthouse.plans.silver import clean
from silthouse.session import run_concurrently, materialize

TRACK_CONTENT = (
    "track_name",
    "artist_id",
    "album_name",
    "duration_sec",
    "release_date",
)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold user table's SCD Type 2 versions, without audit columns or surrogate keys."""
    users = clean(music.USERS, read_archive(spark, data_dir, music.USERS))
    return build_history(users, music.USERS.keys, LOADED_AT)


def history_from_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's country and plan history by source event time rather than load time."""
    tracked_columns = ["country", "subscription_type"]
    change_log = read_archive(spark, data_dir, music.USERS)
    change_log = change_log.select("user_id", *tracked_columns, "updated_at", LOADED_AT)
    return build_history(
        change_log, ["user_id"], "updated_at", tracked_columns, [LOADED_AT]
    ).drop(LOADED_AT)


def current_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every user, most recently changed first."""
    current = history.current_versions(user_history(spark, data_dir))
    return current.orderBy(F.desc(START), "user_id").drop(IS_CURRENT, END)


def users_as_of_date(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 10, 7)
) -> DataFrame:
    """Return the user versions that were valid at any time on ``as_of_date``."""
    return history.versions_on_date(user_history(spark, data_dir), as_of_date)


def plays_as_of_instant(
    spark: SparkSession, data_dir: str, as_of_time: datetime = datetime(2025, 10, 1, 2)
) -> DataFrame:
    """Return the plays as stored in the warehouse at ``as_of_time``, before later corrections."""
    plays = build_history(
        read_archive(spark, data_dir, music.PLAYS), ["stream_id"], LOADED_AT
    )
    return history.versions_at(plays, as_of_time).drop(IS_CURRENT)


def user_key_history(spark: SparkSession, data_dir: str, user_id: int = 2) -> DataFrame:
    """Look up one user's versions, oldest first. The key filter is pushed down to the file scan."""
    versions = history.versions_for_key(
        user_history(spark, data_dir), {"user_id": user_id}
    )
    return versions.select(
        "user_id", "user_name", "subscription_type", *VALIDITY_COLUMNS
    )


def history_metrics(
    spark: SparkSession, data_dir: str, today: date = music.SNAPSHOT_TIME.date()
) -> DataFrame:
    """Return version counts, the user count and the mean version duration for the user history."""
    metrics = history.version_metrics(user_history(spark, data_dir), ["user_id"], today)
    return metrics.withColumnRenamed("unique_keys", "unique_users")


def validity_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscription periods that are inverted, unclosed, overlapping or followed by a gap."""
    users = read_archive(spark, data_dir, music.USERS).filter("start_date IS NOT NULL")
    raw_periods = users.select("user_id", "start_date", "end_date", LOADED_AT)
    periods = latest_per_key(raw_periods, ["user_id", "start_date"], [LOADED_AT])
    return history.find_period_violations(
        periods, ["user_id"], "start_date", "end_date"
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys from 1 to play versions, ordered by load time, then key."""
    plays = read_archive(spark, data_dir, music.PLAYS)
    versions = materialize(plays.select("stream_id", LOADED_AT).distinct())
    numbered = number_in_key_order(versions, LOADED_AT, "stream_id", "factstream_sk")
    return numbered.select(*versions.columns, "factstream_sk")


def point_in_time_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to the plan, country, artist and genre that were valid at its event time."""
    columns_by_table = {
        music.USERS: ["subscription_type", "country"],
        music.TRACKS: ["artist_id"],
        music.ARTISTS: ["genre"],
    }
    users, tracks, artists = run_concurrently(
        spark,
        lambda spec: _materialize_periods(
            spark, data_dir, spec, columns_by_table[spec]
        ),
        columns_by_table,
    )
    tracks = materialize(join_histories(tracks, artists, "artist_id"))
    source_plays = read_table(spark, data_dir, "fact_stream")
    plays = join_as_of(source_plays, users, "user_id", "stream_timestamp")
    plays = join_as_of(
        plays, tracks, "track_id", "stream_timestamp", unjoined=source_plays
    )
    return plays.withColumnRenamed("country", "user_country").select(
        "stream_id",
        "stream_timestamp",
        "subscription_type",
        "user_country",
        "artist_id",
        "genre",
    )


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the old and new value of each track column changed by a load."""
    tracks = read_archive(spark, data_dir, music.TRACKS)
    return history.column_changes(tracks, ["track_id"], LOADED_AT, TRACK_CONTENT)


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly transitions between subscription plans and the distinct users who made them."""
    change_log = read_archive(spark, data_dir, music.USERS)
    return (
        history.get_tracked_changes(
            change_log, ["user_id"], LOADED_AT, ["subscription_type"]
        )
        .groupBy(
            month_start(LOADED_AT).alias("month_start"),
            F.col(history.PREVIOUS)["subscription_type"].alias("from_plan"),
            F.col("subscription_type").alias("to_plan"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def daily_plan_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active subscribers per plan for each day in the date dimension."""
    change_log = read_archive(spark, data_dir, music.USERS).select(
        "user_id", "subscription_type", F.isnull("end_date").alias("active"), LOADED_AT
    )
    active_versions = build_history(change_log, ["user_id"], LOADED_AT).filter("active")
    calendar = read_table(spark, data_dir, "dim_date")
    counts = history.daily_active_counts(
        active_versions, "subscription_type", calendar, "cal_date"
    )
    return counts.withColumnRenamed("headcount", "active_users")


def stale_artist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays whose load-time artist is stale because the track was reassigned or came late."""
    track_artist_history = _materialize_periods(
        spark, data_dir, music.TRACKS, ["artist_id"]
    )
    latest_first_window = Window.partitionBy("track_id").orderBy(F.desc(START))
    stale_versions = (
        history.with_placeholder_versions(track_artist_history, ["track_id"])
        .withColumn("current_artist_id", F.first("artist_id").over(latest_first_window))
        .withColumnRenamed("artist_id", "stamped_artist_id")
        .filter("NOT stamped_artist_id <=> current_artist_id")
    )
    archived_plays = read_archive(spark, data_dir, music.PLAYS).select(
        "stream_id", "track_id", LOADED_AT
    )
    plays = latest_per_key(archived_plays, ["stream_id"], [LOADED_AT])
    is_valid_at_load = F.expr(
        f"({START} IS NULL OR {START} <= {LOADED_AT}) AND {LOADED_AT} < {END}"
    )
    stale_plays = join_dimension(
        plays,
        materialize(stale_versions),
        "track_id",
        "inner",
        is_valid_at_load,
        archived_plays,
    )
    return stale_plays.select(
        "stream_id", "track_id", "stamped_artist_id", "current_artist_id"
    )


def _materialize_periods(
    spark: SparkSession, data_dir: str, spec: TableSpec, columns: list[str]
) -> DataFrame:
    """Materialize the validity periods of ``columns`` per key so that Spark has size statistics."""
    change_log = read_archive(spark, data_dir, spec).select(
        *spec.keys, *columns, LOADED_AT
    )
    return materialize(build_history(change_log, spec.keys, LOADED_AT).drop(IS_CURRENT))
