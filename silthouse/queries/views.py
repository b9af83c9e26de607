"""Denormalized views over the star schema, and their supporting tables and storage layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse import music
from silthouse.config import LOADED_AT, TableSpec
from silthouse.music import read_archive, read_table, table_path
from silthouse.operators.calendar import build_date_range, build_date_dimension
from silthouse.operators.latest import latest_per_key
from silthouse.operators.quality import union_with_labels
from silthouse.operators.star import ViewPart, star_view
from silthouse.plans.silver import clean
from silthouse.session import run_concurrently, materialize, new_scratch_folder
from silthouse.sources.catalog import new_scratch_namespace, register_folder
from silthouse.sources.folders import Folder
from silthouse.sources.snapshots import cluster_table, write_snapshot
from silthouse.sources.statistics import analyze_tables, read_catalog_statistics


def business_view_parts(namespace: str) -> list[ViewPart]:
    """Define the view that joins plays to user and track names in a silver namespace."""
    return [
        ViewPart(f"{namespace}.fact_stream", "p", ["p.stream_id", "p.listen_duration"]),
        ViewPart(
            f"{namespace}.dim_user",
            "u",
            ["u.user_id", "u.user_name"],
            "p.user_id = u.user_id",
        ),
        ViewPart(
            f"{namespace}.dim_track",
            "t",
            ["t.track_id", "t.track_name"],
            "p.track_id = t.track_id",
        ),
    ]


def business_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest archived plays, users and tracks, and build the view over them."""
    namespace = new_scratch_namespace(spark, "silver")

    def publish_snapshot(spec: TableSpec) -> None:
        latest = latest_per_key(
            read_archive(spark, data_dir, spec), spec.keys, [LOADED_AT]
        )
        write_snapshot(
            clean(spec, latest), namespace / spec.name, f"{namespace.name}.{spec.name}"
        )

    run_concurrently(spark, publish_snapshot, [music.PLAYS, music.USERS, music.TRACKS])
    return star_view(spark, business_view_parts(namespace.name))


def snowflake_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reporting table that joins each play to all four dimensions.

    Artists are joined to the tracks rather than to the plays, which saves a shuffle of the plays.
    """

    def read_part(
        table: str, alias: str, columns: list[str], condition: str | None = None
    ) -> ViewPart:
        return ViewPart(read_table(spark, data_dir, table), alias, columns, condition)

    tracks = star_view(
        spark,
        [
            read_part("dim_track", "t", ["track_id", "track_name", "album_name"]),
            read_part(
                "dim_artist", "a", ["artist_name", "genre"], "t.artist_id = a.artist_id"
            ),
        ],
    )
    user_columns = ["user_name", "u.country AS user_country", "subscription_type"]
    parts = [
        read_part("fact_stream", "p", ["stream_id", "listen_duration", "device_type"]),
        read_part("dim_user", "u", user_columns, "p.user_id = u.user_id"),
        ViewPart(
            materialize(tracks), "t", tracks.columns[1:], "p.track_id = t.track_id"
        ),
        read_part("dim_date", "d", ["cal_date", "weekday"], "p.date_key = d.date_key"),
    ]
    marts = new_scratch_namespace(spark, "marts")
    return write_snapshot(
        star_view(spark, parts), marts / "wide_plays", f"{marts.name}.wide_plays"
    )


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension that covers every release date and play date."""
    release_dates = read_table(spark, data_dir, "dim_track").select(
        F.col("release_date").alias("day")
    )
    play_dates = read_table(spark, data_dir, "fact_stream").selectExpr(
        "date(stream_timestamp)"
    )
    return build_date_dimension(
        build_date_range(release_dates.union(play_dates), "day"), "day"
    )


def partitioned_fact_write(
    spark: SparkSession, data_dir: str, codec: str = "snappy"
) -> DataFrame:
    """Write plays partitioned by year and month, then read back and summarize each partition.

    The write has no shuffle, so a high-volume month is written by as many tasks as read it.
    """
    time_column = "stream_timestamp"
    partition_columns = {
        "play_year": F.year(time_column),
        "play_month": F.month(time_column),
    }
    plays = read_table(spark, data_dir, "fact_stream").withColumns(partition_columns)
    folder = new_scratch_folder(spark, "plays_by_month")
    return (
        write_snapshot(plays, folder, partition_by=list(partition_columns), codec=codec)
        .groupBy(*partition_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("listen_duration").alias("listen_seconds"),
            F.min(time_column).alias("first_play"),
            F.max(time_column).alias("last_play"),
        )
    )


def z_ordered_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order plays by user and track to enable data skipping for filters on either column."""
    namespace = _register_external_tables(spark, data_dir, ["fact_stream"])
    table_name = f"{namespace.name}.fact_stream"
    columns = ["user_id", "track_id"]
    folder = namespace / "fact_stream"
    cluster_table(table_name, columns, folder, z_order=True, min_files=16)
    return spark.table(table_name)


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze the user and play tables and return the resulting catalog statistics."""
    tables = ["dim_user", "fact_stream"]
    namespace = _register_external_tables(spark, data_dir, tables).name
    analyze_tables(spark, [f"{namespace}.{table}" for table in tables])
    return union_with_labels(
        {
            table: read_catalog_statistics(spark, f"{namespace}.{table}")
            for table in tables
        }
    )


def _register_external_tables(
    spark: SparkSession, data_dir: str, tables: list[str]
) -> Folder:
    """Register tables from ``data_dir`` as external tables in a new namespace and return it."""
    namespace = new_scratch_namespace(spark, "source")
    for table in tables:
        schema = read_table(spark, data_dir, table).schema
        register_folder(
            f"{namespace.name}.{table}", table_path(spark, data_dir, table), schema
        )
    return namespace
