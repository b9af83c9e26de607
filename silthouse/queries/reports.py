"""Listening and subscription reports.

Where possible, plays are pre-aggregated by the join key to reduce skew. A popular track or a very
active user then contributes only a few rows to the join instead of one row per play.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse.functions.times import month_start
from silthouse.music import add_duration_flag, read_table
from silthouse.operators.latest import top_per_group
from silthouse.operators.quantiles import integer_quantiles
from silthouse.operators.star import join_dimension
from silthouse.session import materialize

SECONDS_PER_HOUR = 3600
# 2^13 registers per HLL sketch: a 1.1% standard error, and near-exact counts at low cardinality.
SKETCH_PRECISION = 13
PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def most_active_users(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the top users by plays, combining users with the same name, country and plan."""
    group_columns = ["user_name", "country", "subscription_type"]
    return (
        read_table(spark, data_dir, "fact_stream")
        .groupBy("user_id")
        .agg(F.count("*").alias("plays"), F.sum("listen_duration").alias("seconds"))
        .join(read_table(spark, data_dir, "dim_user"), "user_id")
        .groupBy(*group_columns)
        .agg(
            F.sum("plays").alias("total_streams"),
            F.sum("seconds").alias("total_listen_seconds"),
        )
        .orderBy(F.desc("total_streams"), *group_columns)
        .limit(top_n)
    )


def most_popular_artists(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top artists by plays, with track counts that include unplayed tracks.

    Artists with the same name, genre and country are combined.
    """
    group_columns = ["artist_name", "genre", "country"]
    play_counts = read_table(spark, data_dir, "fact_stream").groupBy("track_id").count()
    return (
        read_table(spark, data_dir, "dim_track")
        .join(play_counts, "track_id", "left")
        .groupBy("artist_id")
        .agg(F.count("*").alias("tracks"), F.sum(F.zeroifnull("count")).alias("plays"))
        .join(read_table(spark, data_dir, "dim_artist"), "artist_id")
        .groupBy(*group_columns)
        .agg(F.sum("tracks").alias("track_count"), F.sum("plays").alias("stream_count"))
        .orderBy(F.desc("stream_count"), *group_columns)
        .limit(top_n)
    )


def subscription_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users per plan as a percentage of all users, including inactive ones."""
    users = read_table(spark, data_dir, "dim_user")
    total_users = users.agg(F.count("*").cast("decimal(18,0)")).scalar()
    share = (F.col("user_count") * 100).cast("decimal(18,0)") / total_users
    return (
        users.filter("end_date IS NULL")
        .groupBy("subscription_type")
        .agg(F.count("*").alias("user_count"))
        .withColumn("percentage", share.cast("decimal(5,2)"))
        .orderBy(F.desc("user_count"))
    )


def activity_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count, mean listen duration and total hours per device type."""
    return (
        read_table(spark, data_dir, "fact_stream")
        .groupBy("device_type")
        .agg(
            F.count("*").alias("stream_count"),
            F.avg("listen_duration").alias("avg_duration_seconds"),
            (F.sum("listen_duration") / SECONDS_PER_HOUR).alias("total_hours"),
        )
        .orderBy(F.desc("stream_count"))
    )


def track_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each track to its artist's genre, materializing the result so Spark knows its size."""
    tracks = read_table(spark, data_dir, "dim_track").select("track_id", "artist_id")
    artists = read_table(spark, data_dir, "dim_artist").select("artist_id", "genre")
    return materialize(
        join_dimension(tracks, artists, "artist_id", "inner").drop("artist_id")
    )


def monthly_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays, distinct listeners and hours per month and genre, including unmatched plays."""
    plays = read_table(spark, data_dir, "fact_stream")
    months = read_table(spark, data_dir, "dim_date").select(
        "date_key", "cal_year", "cal_month"
    )
    plays_with_month = join_dimension(plays, months, "date_key")
    return (
        join_dimension(
            plays_with_month, track_genres(spark, data_dir), "track_id", unjoined=plays
        )
        .groupBy("cal_year", "cal_month", "genre")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            (F.sum("listen_duration") / SECONDS_PER_HOUR).alias("total_hours"),
        )
    )


def country_track_chart(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the most played tracks per listener country and month."""
    tracks = read_table(spark, data_dir, "dim_track").select("track_id", "track_name")
    countries = read_table(spark, data_dir, "dim_user").select("user_id", "country")
    plays = read_table(spark, data_dir, "fact_stream").filter(
        "stream_timestamp IS NOT NULL"
    )
    play_counts = (
        join_dimension(plays, countries, "user_id", "inner")
        .groupBy(
            "country", month_start("stream_timestamp").alias("month_start"), "track_id"
        )
        .agg(F.count("*").alias("plays"))
        .join(tracks, "track_id")
    )
    group_columns = ["country", "month_start"]
    order_by = [F.desc("plays"), F.col("track_id")]
    ranked = top_per_group(
        play_counts, group_columns, order_by, top_n, "chart_position"
    )
    return ranked.select(
        *group_columns, "chart_position", "track_id", "track_name", "plays"
    )


def listening_by_duration_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listening metrics by track duration bucket and device type."""
    listen_duration = F.col("listen_duration")
    play_count = F.col("count")
    avg_duration = F.sum(listen_duration * play_count) / F.sum(
        F.when(listen_duration.isNotNull(), play_count)
    )
    completed_plays = F.when(
        listen_duration >= F.col("duration_sec"), play_count
    ).otherwise(0)
    return (
        read_table(spark, data_dir, "fact_stream")
        .groupBy("track_id", "device_type", "listen_duration")
        .count()
        .join(add_duration_flag(read_table(spark, data_dir, "dim_track")), "track_id")
        .groupBy("duration_flag", "device_type")
        .agg(
            F.sum(play_count).alias("plays"),
            F.count_distinct("track_id").alias("tracks"),
            F.sum(completed_plays).alias("completed_plays"),
            avg_duration.alias("avg_listen_seconds"),
        )
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and all-time distinct listeners.

    All-time rows have a null month. One HLL sketch is built per track and month, and the sketches
    are then merged per artist.
    """
    tracks = read_table(spark, data_dir, "dim_track").filter("artist_id IS NOT NULL")
    return (
        read_table(spark, data_dir, "fact_stream")
        .filter("user_id IS NOT NULL AND stream_timestamp IS NOT NULL")
        .groupBy("track_id", month_start("stream_timestamp").alias("month"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"),
        )
        .join(tracks, "track_id")
        .withColumn("month_start", F.explode(F.array("month", F.lit(None))))
        .groupBy("artist_id", "month_start")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"),
        )
    )


def approx_listen_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 listen duration per device type."""
    plays = read_table(spark, data_dir, "fact_stream")
    quantiles = integer_quantiles(plays, "device_type", "listen_duration", PERCENTILES)
    return quantiles.withColumnRenamed("count", "plays")
