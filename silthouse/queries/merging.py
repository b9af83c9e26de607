"""Change detection and merge strategies for keyed tables."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse import music
from silthouse.config import INGESTED_AT, LOADED_AT, WriteMode
from silthouse.functions.cleaning import drop_columns
from silthouse.functions.hashing import json_hash
from silthouse.functions.times import timestamp_literal
from silthouse.music import read_archive, read_table
from silthouse.operators import edits
from silthouse.operators.history import CHANGED, with_previous
from silthouse.operators.latest import latest_per_key
from silthouse.operators.merge import (
    CHANGE,
    INSERT,
    UPDATE,
    compare_snapshots,
    with_change_type,
    upsert_changes,
)
from silthouse.plans.silver import clean
from silthouse.queries.ingestion import bootstrap_from_extracts
from silthouse.queries.silver import load_and_read_silver
from silthouse.session import materialize, new_scratch_folder, shared_folder
from silthouse.sources.bronze import read_bronze
from silthouse.sources.catalog import table_folder, new_scratch_namespace
from silthouse.sources.snapshots import write_snapshot
from silthouse.sources.tables import Table

logger = logging.getLogger(__name__)

USER_CONTENT = ("user_name", "country", "subscription_type", "start_date", "end_date")


def detect_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of the source users into the stored users, listing the changed columns."""
    spec = music.USERS
    target_df = latest_per_key(
        read_archive(spark, data_dir, spec), spec.keys, [LOADED_AT]
    )
    source_df = read_table(spark, data_dir, spec.name)
    diff_df = compare_snapshots(
        clean(spec, target_df), clean(spec, source_df), spec.keys
    )
    return diff_df.select(*spec.keys, "change_type", "changed_columns")


def unambiguous_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the content columns of each archived user row and flag changes between loads."""
    hashed_df = read_archive(spark, data_dir, music.USERS).select(
        "user_id", LOADED_AT, json_hash(USER_CONTENT).alias("row_hash")
    )
    flagged_df = with_previous(
        hashed_df.distinct(), ["user_id"], LOADED_AT, ["row_hash"]
    )
    return flagged_df.select(*hashed_df.columns, F.col(CHANGED).alias("changed"))


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last delivered play per user, track and device. Any key column may be null."""
    spec = replace(
        music.RAW_PLAYS,
        keys=["user_id", "track_id", "device_type"],
        tie_order=("stream_id",),
        rules=(drop_columns("date_key"),),
    )
    silver_df = load_and_read_silver(spark, data_dir, spec)
    return silver_df.select(
        *spec.keys, "stream_id", "listen_duration", spec.watermark, INGESTED_AT
    )


def upsert_out_of_order(
    spark: SparkSession, data_dir: str, split_at: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Upsert the later plays before the earlier ones; an older row never overwrites a newer one."""
    plays = read_archive(spark, data_dir, music.PLAYS)
    table = Table(new_scratch_folder(spark, "plays"), music.PLAYS.keys)
    is_later_load = F.col(LOADED_AT) >= timestamp_literal(split_at)
    order_by = [music.PLAYS.watermark, LOADED_AT]
    for batch_df in (plays.filter(is_later_load), plays.filter(~is_later_load)):
        target_df = table.read_for(batch_df)
        table.apply(
            upsert_changes(target_df, batch_df, table.keys, order_by, only_newer=True)
        )
    return table.read()


def insert_if_absent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the first delivery of each play, so re-extraction never creates duplicates."""
    return load_and_read_silver(
        spark, data_dir, replace(music.RAW_PLAYS, mode=WriteMode.INSERT_IF_ABSENT)
    )


def full_reload_after_reset(
    spark: SparkSession, data_dir: str, run_time: datetime = music.SNAPSHOT_TIME
) -> DataFrame:
    """Reset the plays watermark and merge a full extract into the latest archived state.

    This recovers rows that incremental extracts missed. Each row includes its merge ``outcome``.
    """
    spec = music.RAW_PLAYS
    archive = read_archive(spark, data_dir, music.PLAYS)
    warehouse = music.new_warehouse(spark, [spec])
    bootstrap_from_extracts(warehouse, {spec.name: archive})
    silver = warehouse.silver(spec.name)
    latest_plays = latest_per_key(archive, spec.keys, [LOADED_AT])
    base_version = silver.apply(
        with_change_type(latest_plays.withColumnRenamed(LOADED_AT, INGESTED_AT), INSERT)
    )

    warehouse.watermarks.seed([spec])
    (result,) = warehouse.run(music.sources_in(spark, data_dir, [spec]), run_time)

    extracted_df = read_bronze(result.batch) if result.batch else archive.limit(0)
    changes = silver.read_changes(base_version.number, silver.head()).select(
        "stream_id", CHANGE
    )
    outcome = (
        F.when(F.col(CHANGE) == INSERT, "inserted")
        .when(F.col(CHANGE) == UPDATE, "updated")
        .when(F.col("extracted"), "unchanged")
        .otherwise("not_extracted")
    )
    return (
        silver.read()
        .join(changes, "stream_id", "left")
        .join(
            extracted_df.select("stream_id", F.lit(True).alias("extracted")),
            "stream_id",
            "left",
        )
        .select(*archive.drop(LOADED_AT).columns, INGESTED_AT, outcome.alias("outcome"))
    )


def apply_partial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users after applying the pending updates, each setting a subset of columns."""
    users, user_edits = _read_users_and_edits(spark, data_dir)
    updated_users = edits.apply_updates(users, user_edits, music.USERS.keys)
    return write_snapshot(updated_users, new_scratch_folder(spark, "users"))


def insert_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts that satisfy the primary key constraint and return every insert's outcome."""
    users, user_edits = _read_users_and_edits(spark, data_dir)
    output_dir = new_scratch_folder(spark, "users")
    insert_outcomes = write_snapshot(
        edits.validate_inserts(users, user_edits, music.USERS.keys),
        output_dir / "inserts",
    )
    write_snapshot(edits.apply_inserts(users, insert_outcomes), output_dir / "table")
    return insert_outcomes.select(edits.EDIT_ID, "user_id", "outcome")


def apply_edit_script(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Apply all pending statements as if run sequentially and return the resulting users.

    Writes the users to ``edited_users`` and the rejected inserts to ``rejected_inserts``.
    ``database`` must already exist; if omitted, a new one is created and its name is logged.
    """
    users, user_edits = _read_users_and_edits(spark, data_dir)
    database, keys = (
        database or new_scratch_namespace(spark, "edits").name,
        music.USERS.keys,
    )

    def write_table(df: DataFrame, table_name: str) -> DataFrame:
        qualified_name = f"{database}.{table_name}"
        logger.info("writing %s", qualified_name)
        return write_snapshot(df, table_folder(spark, qualified_name), qualified_name)

    with shared_folder(spark).draft() as scratch_dir:
        insert_outcomes = materialize(
            edits.validate_inserts(users, user_edits, keys), scratch_dir
        )
        write_table(
            insert_outcomes.filter(F.col("outcome") != edits.INSERTED),
            "rejected_inserts",
        )
        return write_table(
            edits.apply_script(users, user_edits, insert_outcomes, keys), "edited_users"
        )


def _read_users_and_edits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "dim_user"), read_table(
        spark, data_dir, "user_edits"
    )
