from itertools import permutations

import pytest

from silthouse.config import TableSpec, WriteMode
from silthouse.operators.latest import latest_per_key
from silthouse.operators.merge import (
    classify_changes,
    classify_latest_changes,
    compare_snapshots,
    insert_only_changes,
    upsert_changes,
)
from silthouse.plans.silver import load_silver
from silthouse.session import run_concurrently
from silthouse.sources.tables import Table
from tests.support import (
    assert_rows,
    to_multiset,
    day,
    create_df,
    settings,
    measure_shuffle_bytes,
)

KEY_VALUE_SCHEMA = "id BIGINT, value STRING"


def test_upsert_is_null_safe_and_distinguishes_null_from_empty_string(spark):
    target_df = create_df(
        spark, KEY_VALUE_SCHEMA, (None, "a"), (0, None), (1, None), (9, "kept")
    )
    batch_df = create_df(
        spark, KEY_VALUE_SCHEMA, (None, "b"), (0, None), (1, ""), (2, None)
    )
    assert_rows(
        upsert_changes(target_df, batch_df, ["id"]),
        (None, "b", "update"),
        (0, None, "unchanged"),
        (1, "", "update"),
        (2, None, "insert"),
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    df = create_df(
        spark, "id INT, at INT, value STRING", (1, 5, "a"), (1, 5, "b"), (1, None, "z")
    )
    for num_partitions in (1, 3):
        assert_rows(
            latest_per_key(df.repartition(num_partitions), ["id"], ["at"]), (1, 5, "b")
        )


def test_upsert_compares_nested_values_ignoring_map_order(spark):
    schema = "id INT, tags ARRAY<STRING>, `odd.name` MAP<STRING, INT>"
    target_df = create_df(
        spark, schema, (1, ["x", None], [("a", 1), ("b", 2)]), (2, [], [("a", 1)])
    )
    batch_df = create_df(
        spark, schema, (1, ["x", None], [("b", 2), ("a", 1)]), (2, [], [("a", 2)])
    )
    changes_df = upsert_changes(target_df, batch_df, ["id"])
    assert_rows(changes_df.select("id", "_change"), (1, "unchanged"), (2, "update"))


def test_new_column_updates_only_rows_with_non_null_values(spark):
    target_df = create_df(spark, "id BIGINT", (1,), (2,))
    changes_df = upsert_changes(
        target_df, create_df(spark, KEY_VALUE_SCHEMA, (1, None), (2, "x")), ["id"]
    )
    assert_rows(changes_df, (1, None, "unchanged"), (2, "x", "update"))


def test_only_newer_upserts_are_independent_of_batch_order(spark, folder):
    batches = [
        [(1, 1, "old"), (2, None, "unknown")],
        [(1, 3, "new")],
        [(1, 2, "mid"), (2, 0, "x")],
    ]

    def check_batch_order(order):
        table = Table(folder / "".join(map(str, order)), ["id"])
        for index in order:
            batch_df = create_df(spark, "id INT, at INT, value STRING", *batches[index])
            target_df = table.read_for(batch_df)
            table.apply(
                upsert_changes(target_df, batch_df, ["id"], ["at"], only_newer=True)
            )
        assert_rows(table.read(), (1, 3, "new"), (2, 0, "x"))

    run_concurrently(spark, check_batch_order, permutations(range(3)))


def test_insert_only_ignores_existing_keys_and_duplicates(spark):
    target_df = create_df(spark, KEY_VALUE_SCHEMA, (None, "a"), (1, "a"))
    batch_df = create_df(
        spark, KEY_VALUE_SCHEMA, (None, "b"), (1, "b"), (2, "b"), (2, "b")
    )
    assert_rows(
        insert_only_changes(target_df, latest_per_key(batch_df, ["id"]), ["id"]),
        (2, "b", "insert"),
    )


def test_compare_snapshots_lists_changed_columns(spark):
    schema = "id INT, a STRING, b INT"
    old_df = create_df(spark, schema, (None, None, 1), (1, "x", 1), (2, "x", 1))
    new_df = create_df(spark, schema, (None, "", 2), (1, "x", 1), (3, None, None))
    assert_rows(
        compare_snapshots(old_df, new_df, ["id"]).drop("a", "b"),
        (None, "update", "a,b"),
        (1, "unchanged", None),
        (2, "absent", None),
        (3, "insert", None),
    )


@pytest.mark.parametrize("not_below", [(), ("at",)])
def test_classify_latest_changes_matches_deduplicate_then_classify(spark, not_below):
    value_exprs = (
        "nullif(pmod(hash(id), 3), 0) AS at",
        "nullif(pmod(hash(id, 1), 2), 0) AS value",
    )
    kind_expr = "element_at(array(NULL, '', 'a'), int(id % 3) + 1) AS kind"
    target_df = spark.range(300).selectExpr(
        "nullif(id div 3, 7) AS key", kind_expr, *value_exprs
    )
    key_expr = "nullif(pmod(hash(id, 2), 150), 7) AS key"
    batch_df = spark.range(1200).selectExpr(key_expr, kind_expr, *value_exprs)
    keys = ["key", "kind"]
    actual_df = classify_latest_changes(target_df, batch_df, keys, ["at"], not_below)
    expected_df = classify_changes(
        target_df, latest_per_key(batch_df, keys, ["at"]), keys, not_below
    )
    assert actual_df.dtypes == expected_df.dtypes and to_multiset(
        actual_df
    ) == to_multiset(expected_df)
    assert_rows(
        actual_df.select("_change").distinct(), ("insert",), ("update",), ("unchanged",)
    )


def test_upsert_shuffles_batch_once_and_limits_hot_key_shuffle(spark):
    def generate_df(num_rows, key_expr):
        return spark.range(0, num_rows, 1, 2).selectExpr(
            f"{key_expr} AS key", "repeat(id, 200) AS value"
        )

    target_df, batch_df, skewed_df = (
        generate_df(num_rows, f"nullif(id % {num_keys}, 0)")
        for num_rows, num_keys in ((9, 9), (900, 900), (900, 2))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        full_shuffle_bytes = measure_shuffle_bytes(batch_df.repartition(2))
        assert (
            measure_shuffle_bytes(upsert_changes(target_df, batch_df, ["key"]))
            < 1.1 * full_shuffle_bytes
        )
        assert (
            measure_shuffle_bytes(upsert_changes(target_df, skewed_df, ["key"]))
            < 0.05 * full_shuffle_bytes
        )


@pytest.mark.parametrize(
    ("options", "if_older", "if_newer"),
    [
        ({}, "older", "newer"),
        ({"refuse_older": True}, "first", "newer"),
        ({"mode": WriteMode.INSERT_IF_ABSENT}, "first", "first"),
    ],
)
def test_composite_key_load_respects_table_options(
    spark, folder, options, if_older, if_newer
):
    create_df(
        spark,
        "id INT, kind STRING, value STRING, at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ",
        (None, None, "first", day(2), day(5)),
        (1, None, "first", day(2), day(5)),
        (None, None, "older", day(1), day(6)),
        (1, None, "older", day(1), day(6)),
        (1, None, "newer", day(3), day(6)),
        *[(1, "", "added", day(1), day(6))] * 2,
    ).write.parquet((folder / "bronze").path)
    spec = TableSpec("items", "id, kind", "at", **options)
    silver = Table(folder / "silver", spec.keys)
    load_silver(spec, folder / "bronze", silver)
    loaded_df = silver.read().select(*spec.keys, "value")
    assert_rows(
        loaded_df, (None, None, if_older), (1, None, if_newer), (1, "", "added")
    )
