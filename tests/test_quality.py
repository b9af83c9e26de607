from datetime import date, datetime

from silthouse.operators.calendar import build_date_range, build_date_dimension
from silthouse.operators.history import (
    END,
    START,
    find_period_violations,
    versions_at,
    versions_on_date,
)
from silthouse.operators.quality import (
    ForeignKey,
    find_missed_rows,
    orphan_counts,
    detect_volume_anomalies,
)
from tests.support import assert_rows, day, create_df


def test_volume_exactly_at_threshold_is_not_an_anomaly(spark):
    def evaluate_last_day(volume):
        timestamps = [
            day(day_number)
            for day_number, n in enumerate([1, 0, 2, volume], 1)
            for _ in range(n)
        ]
        daily_df = detect_volume_anomalies(
            create_df(spark, "t TIMESTAMP_NTZ", (None,), *zip(timestamps)), "t", 3
        )
        return daily_df.filter("baseline_mean IS NOT NULL").drop("day")

    assert_rows(evaluate_last_day(4), (4, 1.0, 1.0, False))
    assert_rows(evaluate_last_day(5), (5, 1.0, 1.0, True))


def test_null_foreign_key_is_orphan_even_if_parent_has_null_key(spark):
    child_df = create_df(spark, "id INT", (1,), (2,), (2,), (None,))
    parent_df = create_df(spark, "id INT", (1,), (1,), (None,))
    assert_rows(orphan_counts(child_df, ForeignKey("id", parent_df)), (4, 3))


def test_find_missed_rows_excludes_pending_and_unchanged_rows(spark):
    schema = "id INT, name STRING, changed TIMESTAMP_NTZ"
    bronze_rows = [(key, None, day(5), day(6)) for key in (1, 2, 3, 4, 5)]
    source_rows = [
        (1, None, day(5)),
        (2, "", day(5)),
        (3, "", day(7)),
        (4, "", None),
        (6, "", day(5)),
    ]
    bronze_df = create_df(spark, f"{schema}, loaded_at TIMESTAMP_NTZ", *bronze_rows)
    assert_rows(
        find_missed_rows(
            create_df(spark, schema, *source_rows), bronze_df, ["id"], "changed"
        ),
        (2, "differs"),
        (4, "null_watermark"),
        (5, "deleted"),
        (6, "never_landed"),
    )


def test_period_can_have_multiple_violations(spark):
    periods = [(1, 1, 0), (1, 3, None), (1, 5, 8), (1, 7, 9), (1, 9, None)]
    violations_df = find_period_violations(
        create_df(spark, "id INT, a INT, z INT", *periods), ["id"], "a", "z"
    )
    assert_rows(
        violations_df.select("a", "fault"),
        (1, "inverted"),
        (1, "gap"),
        (3, "unclosed"),
        (5, "overlap"),
    )


def test_change_timestamp_matches_one_version_and_change_date_matches_both(spark):
    noon = datetime(2025, 1, 2, 12)
    schema = f"name STRING, {START} TIMESTAMP_NTZ, {END} TIMESTAMP_NTZ"
    history_df = create_df(spark, schema, ("old", day(1), noon), ("new", noon, None))
    assert_rows(versions_at(history_df, noon).select("name"), ("new",))
    assert_rows(
        versions_on_date(history_df, noon.date()).select("name"), ("old",), ("new",)
    )


def test_date_dimension_includes_leap_day(spark):
    bounds_df = create_df(
        spark, "d DATE", (date(2024, 3, 1),), (None,), (date(2024, 2, 28),)
    )
    assert_rows(
        build_date_dimension(build_date_range(bounds_df, "d"), "d").select(
            "date_key", "weekday"
        ),
        (20240228, "Wednesday"),
        (20240229, "Thursday"),
        (20240301, "Friday"),
    )
