"""Recommendation and churn models trained on historical warehouse data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse import music
from silthouse.config import LOADED_AT, TableSpec
from silthouse.functions.times import timestamp_literal
from silthouse.music import read_archive, read_table
from silthouse.operators.classify import fit_logistic_regression
from silthouse.operators.latest import latest_per_key
from silthouse.operators.recommend import recommend
from silthouse.queries.reports import track_genres
from silthouse.session import materialize

RECENT_DAYS = 14
SKIP_SECONDS = 30
HOLDOUT_MODULUS = 5


def track_recommendations(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Recommend ten unplayed tracks per user, ranked by genre affinity and popularity."""
    interactions = (
        read_table(spark, data_dir, "fact_stream")
        .filter(F.col("stream_timestamp") < timestamp_literal(train_before))
        .selectExpr("user_id AS user", "track_id AS item")
        .dropna()
    )
    genres = track_genres(spark, data_dir).selectExpr(
        "track_id AS item", "lower(trim(genre)) AS category"
    )
    return recommend(interactions, genres).toDF(
        "user_id", "list_position", "track_id", "score"
    )


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 8, 25, 2)
) -> DataFrame:
    """Return the predicted churn risk and actual outcome for subscribers active at ``cutoff``.

    Fits a logistic regression on features from data loaded by the cutoff. Every fifth user ID is
    held out from training, and only those users are returned, for out-of-sample evaluation.
    """
    labels = read_table(spark, data_dir, "dim_user").selectExpr(
        "user_id", "end_date IS NOT NULL AS cancelled"
    )
    features = subscriber_features(spark, data_dir, cutoff)
    subscribers = materialize(features.join(labels, "user_id"))
    is_holdout = F.col("user_id") % HOLDOUT_MODULUS == 0
    risk = fit_logistic_regression(
        subscribers.filter(~is_holdout), "features", "cancelled"
    )
    return subscribers.filter(is_holdout).select(
        "user_id", "cancelled", risk.alias("risk")
    )


def subscriber_features(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> DataFrame:
    """Build point-in-time plan, tenure and listening features for users active at ``cutoff``."""

    def read_as_of_cutoff(spec: TableSpec, *columns: str) -> DataFrame:
        loaded_df = read_archive(spark, data_dir, spec).filter(
            F.col(LOADED_AT) <= timestamp_literal(cutoff)
        )
        selected_df = loaded_df.select(*spec.keys, *columns, LOADED_AT)
        return latest_per_key(selected_df, spec.keys, [LOADED_AT])

    def days_since(column: str) -> Column:
        return F.greatest(
            F.datediff(F.lit(cutoff.date()), F.col(column).cast("date")), F.lit(0)
        )

    listening_stats = (
        read_as_of_cutoff(music.PLAYS, "user_id", "listen_duration", "stream_timestamp")
        .withColumn("age", days_since("stream_timestamp"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("age") <= RECENT_DAYS).alias("recent_plays"),
            F.count_if(F.col("listen_duration") < SKIP_SECONDS).alias("skips"),
            F.min("age").alias("idle_days"),
        )
    )
    features = [
        F.isnull("plays"),
        F.log1p("plays"),
        F.log1p("recent_plays"),
        F.log1p("idle_days"),
        F.col("skips") / (F.col("plays") + 1),
        F.log1p(days_since("start_date")),
        *[F.lower(F.trim("subscription_type")) == plan.lower() for plan in music.PLANS],
    ]
    feature_array = F.array(
        *[F.zeroifnull(feature.cast("double")) for feature in features]
    )
    return (
        read_as_of_cutoff(music.USERS, "subscription_type", "start_date", "end_date")
        .filter("end_date IS NULL")
        .join(listening_stats, "user_id", "left")
        .select("user_id", feature_array.alias("features"))
    )
