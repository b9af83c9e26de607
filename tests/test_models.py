import shutil
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from silthouse.operators import recommend as recommending
from silthouse.operators.classify import fit_logistic_regression
from silthouse.queries import models
from silthouse.session import shared_folder
from tests.support import (
    to_multiset,
    get_data_file_mtimes,
    connect_duckdb,
    create_df,
    settings,
)


def copy_with_replaced_table(data_dir, target_dir, table_name, sql):
    """Copy a data directory, replace one table with a query result, and return the new path."""
    shutil.copytree(
        data_dir, target_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    target_dir.chmod(0o755)
    connect_duckdb(data_dir).sql(f"COPY ({sql}) TO '{target_dir}/{table_name}.parquet'")
    return str(target_dir)


def test_logistic_regression_raises_if_not_converged(spark):
    df = spark.range(300).selectExpr(
        "array(id / 300, id % 7 / 7) AS x", "id + id % 7 > 99 AS y"
    )
    with pytest.raises(ArithmeticError, match="converge"):
        fit_logistic_regression(df, "x", "y", max_iterations=2)
    assert (
        df.filter((fit_logistic_regression(df, "x", "y") > 0.5) == df["y"]).count()
        > 285
    )


def test_recommend_leaves_no_intermediate_files(spark):
    files_before = get_data_file_mtimes(shared_folder(spark))
    interactions_df = create_df(spark, "user INT, item INT", (1, 1), (2, 2))
    result_df = recommending.recommend(
        interactions_df, create_df(spark, "item INT, category STRING")
    )
    assert len(get_data_file_mtimes(shared_folder(spark)).keys() - files_before) == len(
        result_df.inputFiles()
    )


def test_recommendations_are_unchanged_with_auto_broadcast_disabled(spark):
    interactions_df = spark.range(120).selectExpr(
        "id % 11 AS user", "id * id % 37 AS item"
    )
    categories_df = spark.range(30).selectExpr(
        "id AS item", "nullif(id % 4, 0) AS category"
    )
    expected = to_multiset(recommending.recommend(interactions_df, categories_df))
    assert expected
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            to_multiset(recommending.recommend(interactions_df, categories_df))
            == expected
        )


def test_recommendations_are_top_scoring_unseen_items(spark, monkeypatch):
    monkeypatch.setattr(recommending, "POSITIONS_PER_ROW", 7)
    rng = Random(5)
    categories = {item: rng.choice(["a", "b", "all", None]) for item in range(55)}
    user_items = {
        user: set(rng.sample(range(60), rng.randint(1, 25))) for user in range(25)
    }
    user_items |= {97: set(range(57)), 98: set(range(60))}
    popularity = Counter(item for items in user_items.values() for item in items)

    def compute_score(user, item):
        weight = recommending.PRIOR_ITEMS * popularity[item] / popularity.total()
        if categories.get(item):
            category_items = [
                other
                for other in popularity
                if categories.get(other) == categories[item]
            ]
            weight += (
                len(user_items[user] & set(category_items))
                * popularity[item]
                / sum(popularity[i] for i in category_items)
            )
        return weight / (len(user_items[user]) + recommending.PRIOR_ITEMS)

    interactions = [
        (user, item) for user, items in user_items.items() for item in items
    ]
    recommendations = defaultdict(list)
    for row in sorted(
        recommending.recommend(
            create_df(spark, "user INT, item INT", *interactions, *interactions[:40]),
            create_df(spark, "item INT, category STRING", *categories.items()),
        ).collect()
    ):
        recommendations[row.user].append(row)
    for user, items in user_items.items():
        top_scores = sorted(
            (compute_score(user, item) for item in popularity.keys() - items),
            reverse=True,
        )[:10]
        assert [row.position for row in recommendations[user]] == list(
            range(1, len(top_scores) + 1)
        )
        assert len({row.item for row in recommendations[user]} - items) == len(
            top_scores
        )
        assert [row.score for row in recommendations[user]] == pytest.approx(top_scores)
        assert [
            compute_score(user, row.item) for row in recommendations[user]
        ] == pytest.approx(top_scores)


def test_recommendations_beat_popularity_baseline_on_holdout_plays(spark, large_data):
    train_tracks = defaultdict(set)
    holdout_tracks = defaultdict(set)
    for user, track, is_holdout in connect_duckdb(large_data).sql("""
        SELECT DISTINCT user_id, track_id, stream_timestamp >= TIMESTAMP '2025-10-01'
        FROM fact_stream WHERE COLUMNS(['user_id', 'track_id', 'stream_timestamp']) IS NOT NULL
    """).fetchall():
        (holdout_tracks if is_holdout else train_tracks)[user].add(track)
    listener_counts = Counter(
        track for tracks in train_tracks.values() for track in tracks
    )
    ranked_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline_hits = sum(
        not holdout_tracks[user].isdisjoint(
            [t for t in ranked_tracks[: len(seen) + 10] if t not in seen][:10]
        )
        for user, seen in train_tracks.items()
    )
    rows = models.track_recommendations(spark, large_data).collect()
    assert Counter(row.user_id for row in rows) == dict.fromkeys(train_tracks, 10)
    users_with_hits = {
        row.user_id for row in rows if row.track_id in holdout_tracks[row.user_id]
    }
    assert len(users_with_hits) > 1.3 * baseline_hits


def test_holdout_plays_do_not_leak_into_recommendations(spark, data_dirs, tmp_path):
    train_sql = "FROM fact_stream WHERE stream_timestamp < TIMESTAMP '2025-10-01'"
    train_dir = copy_with_replaced_table(
        data_dirs[1], tmp_path / "data", "fact_stream", train_sql
    )
    results = [
        to_multiset(models.track_recommendations(spark, data_dir))
        for data_dir in (data_dirs[1], train_dir)
    ]
    assert results[0] == results[1] != to_multiset([])


def test_cancellation_risk_exceeds_holdout_auc_threshold(spark, large_data):
    rows = models.cancellation_risk(spark, large_data).collect()
    assert all(row.user_id % 5 == 0 and 0 < row.risk < 1 for row in rows)
    cancelled_scores, retained_scores = (
        [row.risk for row in rows if row.cancelled is label] for label in (True, False)
    )
    area_under_curve = (
        np.sign(np.subtract.outer(cancelled_scores, retained_scores)).mean() + 1
    ) / 2
    assert area_under_curve > 0.7


def test_holdout_labels_do_not_leak_into_risk_scores(spark, small_data, tmp_path):
    cancel_holdout_sql = """
        SELECT * REPLACE (if(user_id % 5 = 0, DATE '2025-10-01', end_date) AS end_date)
        FROM dim_user"""
    modified_dir = copy_with_replaced_table(
        small_data, tmp_path / "data", "dim_user", cancel_holdout_sql
    )
    scores_before, scores_after = (
        dict(models.cancellation_risk(spark, data_dir).drop("cancelled").collect())
        for data_dir in (small_data, modified_dir)
    )
    assert scores_before and scores_after == pytest.approx(scores_before)


def test_models_handle_small_and_empty_datasets(spark, data_dirs):
    _, edge_case_dir, empty_dir = data_dirs
    assert all(
        0 <= row.risk <= 1
        for row in models.cancellation_risk(spark, edge_case_dir).collect()
    )
    assert models.cancellation_risk(spark, empty_dir).isEmpty()
    assert models.track_recommendations(spark, empty_dir).isEmpty()
