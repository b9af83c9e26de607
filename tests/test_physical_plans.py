"""Tests for the physical plan properties that keep jobs fast on large tables."""

import pytest
from pyspark.sql import functions as F

from silthouse.operators.latest import latest_per_key
from silthouse.operators.star import ViewPart, join_dimension, star_view
from silthouse.queries import history, monitoring, reports, views
from silthouse.sources import key_ranges
from tests.support import get_executed_plan, settings

# Simulate large tables by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("job", [views.business_view, history.point_in_time_star])
def test_hot_track_key_does_not_skew_shuffle_joins(spark, large_data, job):
    with settings(spark, LARGE_DATA_CONF):
        df = job(spark, large_data)
        assert "Broadcast" not in get_executed_plan(df)
        assert largest_task_share(df) < 1.5 / 32


def test_dimension_join_balances_hot_and_null_keys_and_matches_left_join(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    fact_df = spark.range(30_000).selectExpr("id", key_expr)
    dim_df = spark.range(15_000).selectExpr("int(id) AS key", "-id AS value")
    parts = [
        ViewPart(fact_df, "f", ["f.*"]),
        ViewPart(dim_df, "d", ["value"], "f.key = d.key"),
    ]
    with settings(spark, LARGE_DATA_CONF):
        baseline_df = fact_df.join(dim_df, "key", "left").select("id", "key", "value")
        assert largest_task_share(baseline_df) > 1 / 3
        for joined_df in (
            join_dimension(fact_df, dim_df, "key"),
            star_view(spark, parts),
        ):
            assert sorted(joined_df.collect()) == sorted(baseline_df.collect())
            assert largest_task_share(joined_df) < 2 / 32


@pytest.mark.parametrize(
    "job",
    [
        history.daily_plan_headcount,
        history.stale_artist_audit,
        monitoring.change_counts,
        monitoring.daily_volume_anomalies,
        monitoring.missed_rows_audit,
        reports.subscription_share,
    ],
)
def test_range_and_aggregate_queries_avoid_cross_joins(spark, small_data, job):
    plan = get_executed_plan(job(spark, small_data))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_duplicate_keys_are_dropped_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 2 AS key", "id AS at")
    pre_shuffle_plan = get_executed_plan(latest_per_key(df, ["key"], ["at"])).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_history_key_filter_is_pushed_down_to_scan(spark, small_data):
    assert "EqualNullSafe(user_id,2)" in get_executed_plan(
        history.user_key_history(spark, small_data)
    )


def test_reports_prune_columns_and_aggregate_before_join(spark, small_data):
    plan = get_executed_plan(reports.most_active_users(spark, small_data))
    assert "ReadSchema: struct<user_id:bigint,listen_duration:int>" in plan
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("Join")
        < plan.index("keys=[user_id")
    )
