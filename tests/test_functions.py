import json
from datetime import date, datetime
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.types import StructType

from silthouse import music
from silthouse.config import TableSpec, WriteMode, parse_key_columns
from silthouse.functions.cleaning import drop_columns, bucketize
from silthouse.functions.hashing import concat_hash, json_hash
from silthouse.functions.times import (
    hour_start,
    timestamp_literal,
    month_start,
    time_slot,
)
from silthouse.operators.conform import cast_with_rescue
from silthouse.plans.silver import clean
from tests.support import assert_rows, create_df


def test_track_cleaning_buckets_duration_and_replaces_only_ascii_hyphens(spark):
    tracks_df = create_df(
        spark,
        "track_name STRING, duration_sec INT",
        ("a--b", 150),
        ("a–b", 151),
        (" -", 299),
        (None, 300),
        ("", None),
    )
    assert_rows(
        clean(music.TRACKS, tracks_df),
        ("a  b", 150, "low"),
        ("a–b", 151, "medium"),
        ("  ", 299, "medium"),
        (None, 300, "high"),
        ("", None, "high"),
    )


def test_bucketize_null_label_is_configurable(spark):
    assert_rows(
        create_df(spark, "n INT", (None,)).select(bucketize("n", 1, 2, if_null=None)),
        (None,),
    )


def test_drop_columns_ignores_missing_columns(spark):
    assert create_df(spark, "a INT, b INT").transform(
        drop_columns("b", "c")
    ).columns == ["a"]


def test_concat_hash_serializes_values_as_plain_strings(spark):
    row = "é", None, date(2025, 3, 9), datetime(2025, 3, 9, 2, 30, 0, 120000)
    df = create_df(spark, "a STRING, b INT, c DATE, d TIMESTAMP_NTZ", row)
    expected = sha256("é~~2025-03-09~2025-03-09 02:30:00.12".encode()).hexdigest()
    assert_rows(df.select(concat_hash(df.columns)), (expected,))


def test_json_hash_avoids_concat_hash_collisions(spark):
    pairs = list(product([None, "", "null", "~", "a", "a~", '","', "\\"], repeat=2))
    df = create_df(spark, "a STRING, b STRING", *pairs)
    assert df.select(json_hash(["a", "b"])).distinct().count() == len(pairs)
    assert df.select(concat_hash(["a", "b"])).distinct().count() < len(pairs)


def test_time_functions_ignore_dst_gap(spark):
    df = create_df(spark, "t TIMESTAMP_NTZ", (datetime(2025, 3, 9, 2, 30),))
    assert_rows(
        df.select(hour_start("t"), month_start("t")),
        (datetime(2025, 3, 9, 2), date(2025, 3, 1)),
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    timestamp_col = timestamp_literal(datetime.fromisoformat("2025-10-10T02:00+02:00"))
    assert_rows(spark.range(1).select(timestamp_col), (datetime(2025, 10, 10),))


def test_time_slots_have_equal_width_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 30),
        datetime(1970, 1, 1),
        datetime(1970, 1, 1, 0, 30),
    ]
    slots_df = create_df(spark, "t TIMESTAMP_NTZ", *zip(timestamps)).select(
        time_slot("t", 30)
    )
    assert_rows(slots_df, (-1,), (0,), (1,))


def test_failed_casts_preserve_original_values_in_rescued_data(spark):
    # The malformed values are synthetic.
    df = create_df(
        spark,
        "n STRING, wide BIGINT, exact DOUBLE",
        (" +07 ", 1, 2.0),
        (" 3:25", 2**40, 2.5),
        (None, None, None),
    )
    target_schema = StructType.fromDDL("n INT, wide INT, exact INT")
    valid_row, malformed_row, null_row = cast_with_rescue(df, target_schema).collect()
    assert tuple(valid_row) == (7, 1, 2, None, None)
    assert tuple(malformed_row)[:4] == (None, None, None, "n,wide,exact")
    assert json.loads(malformed_row.rescued_data) == {
        "n": " 3:25",
        "wide": 2**40,
        "exact": 2.5,
    }
    assert set(null_row) == {None}


def test_parse_key_columns_accepts_comma_separated_string():
    assert parse_key_columns("a, b") == parse_key_columns(["a", "b"]) == ("a", "b")
    with pytest.raises(ValueError):
        parse_key_columns("a,,b")


def test_append_only_table_cannot_track_history():
    with pytest.raises(ValueError):
        TableSpec("log", "id", "at", mode=WriteMode.APPEND)
