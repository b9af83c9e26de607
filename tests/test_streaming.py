"""Streaming jobs must produce the same tables regardless of micro-batch boundaries or restarts."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from silthouse import music
from silthouse.queries import live_sql
from silthouse.sources.tables import Table
from silthouse.streaming.activity import maintain_hourly_totals, maintain_sessions
from silthouse.streaming.files import append_files, read_file_stream
from silthouse.streaming.totals import maintain_corrected_totals
from tests.support import (
    assert_rows,
    to_multiset,
    get_data_file_mtimes,
    day,
    connect_duckdb,
    write_bronze_load,
    corrupt_files,
)


@pytest.fixture
def stopping_after_each_write(monkeypatch):
    """Inject a failure after each new table write and return a runner that retries until success."""
    original_apply, seen_writes = Table.apply, set()

    def apply_then_fail(table, changes, **kwargs):
        commit = original_apply(table, changes, **kwargs)
        write_id = (table.folder.path, kwargs["position"])
        if write_id not in seen_writes:
            seen_writes.add(write_id)
            raise InterruptedError
        return commit

    def run_with_retries(job):
        for attempt in count():
            try:
                table = job()
            except StreamingQueryException as exc:
                assert "InterruptedError" in str(exc)
            else:
                assert attempt > 1
                return table.read()

    monkeypatch.setattr(Table, "apply", apply_then_fail)
    return run_with_retries


@pytest.fixture
def scattered_plays(folder, data_dirs):
    """Split the edge-case plays across three files, out of event-time order."""
    plays = pq.read_table(Path(data_dirs[1]) / "fact_stream.parquet")
    plays_dir = folder / "plays"
    plays_dir.create()
    for file_index in range(3):
        pq.write_table(plays[file_index::3], f"{plays_dir.path}/{file_index}.parquet")
    return plays_dir


def query_expected_rows(data_dirs, sql):
    return to_multiset(connect_duckdb(data_dirs[1]).sql(sql).fetchall())


def test_appends_happen_exactly_once(
    folder, data_dirs, scattered_plays, stopping_after_each_write
):
    table = Table(folder / "table")

    def run_append():
        append_files(scattered_plays, table, max_files=2)
        return table

    assert to_multiset(stopping_after_each_write(run_append)) == query_expected_rows(
        data_dirs, "FROM fact_stream"
    )
    assert table.head().number == 2


def test_hourly_totals(folder, data_dirs, scattered_plays, stopping_after_each_write):
    plays_df = read_file_stream(scattered_plays, max_files=1)
    columns = "stream_timestamp", ["device_type"], "listen_duration"
    totals_df = stopping_after_each_write(
        lambda: maintain_hourly_totals(plays_df, folder / "out", *columns)
    )
    assert to_multiset(totals_df) == query_expected_rows(
        data_dirs, live_sql.STREAMING_HOURLY_ACTIVITY
    )


def test_sessions(folder, data_dirs, scattered_plays, stopping_after_each_write):
    plays_df = read_file_stream(scattered_plays, max_files=1)
    columns = "user_id", "stream_timestamp", "listen_duration"
    sessions_df = stopping_after_each_write(
        lambda: maintain_sessions(plays_df, folder / "out", *columns)
    )
    assert to_multiset(sessions_df) == query_expected_rows(
        data_dirs, live_sql.STREAMING_LISTENING_SESSIONS
    )


def test_corrected_totals(spark, folder, data_dirs, stopping_after_each_write):
    bronze_path = music.table_path(spark, data_dirs[1], "bronze_stream")
    columns = ["stream_id"], "track_id", "listen_duration"
    totals_df = stopping_after_each_write(
        lambda: maintain_corrected_totals(bronze_path, folder, *columns)
    )
    assert to_multiset(totals_df) == query_expected_rows(
        data_dirs, live_sql.STREAMING_TRACK_TOTALS
    )


def test_out_of_order_events_merge_sessions_and_extend_session_start(folder):
    def at_minute(minutes):
        return day(1) + timedelta(minutes=minutes)

    def process_batch(*minutes):
        events = [(1, at_minute(minute), None) for minute in minutes]
        write_bronze_load(
            folder / "in", day(9), "who INT, at TIMESTAMP_NTZ, seconds INT", *events
        )
        stream_df = read_file_stream(folder / "in")
        return maintain_sessions(
            stream_df, folder / "out", "who", "at", "seconds"
        ).read()

    assert_rows(
        process_batch(30, 90),
        (1, at_minute(30), at_minute(30), 1, None),
        (1, at_minute(90), at_minute(90), 1, None),
    )
    assert_rows(process_batch(60), (1, at_minute(30), at_minute(90), 3, None))
    assert_rows(
        process_batch(0, 121),
        (1, at_minute(0), at_minute(90), 4, None),
        (1, at_minute(121), at_minute(121), 1, None),
    )


def test_batch_prunes_partitions_of_sessions_ended_on_earlier_days(folder):
    def process_batch(*timestamps):
        write_bronze_load(
            folder / "in",
            day(9),
            "who INT, at TIMESTAMP_NTZ, n INT",
            *[(1, t, 1) for t in timestamps],
        )
        return maintain_sessions(
            read_file_stream(folder / "in"), folder / "out", "who", "at", "n"
        )

    long_session_times = [
        day(2) + timedelta(minutes=minute) for minute in range(0, 2 * 1440, 20)
    ]
    process_batch(day(1), *long_session_times)
    corrupt_files(
        file
        for file in get_data_file_mtimes(folder / "out")
        if "=2025-01-01" in str(file)
    )
    recent_df = process_batch(day(4)).read(
        only=lambda end_date: end_date > "2025-01-01"
    )
    assert_rows(recent_df, (1, day(2), day(4), 145, 145))


def test_corrected_totals_remove_empty_groups(folder):
    def process_batch(load_day, *rows):
        write_bronze_load(
            folder / "in", day(load_day), "id INT, track INT, seconds INT", *rows
        )
        return maintain_corrected_totals(
            folder / "in", folder, ["id"], "track", "seconds"
        ).read()

    assert_rows(process_batch(1, (1, 10, 5), (2, None, None)), (10, 1, 5), (None, 1, 0))
    assert_rows(process_batch(2, (1, None, 7), (2, None, None)), (None, 2, 7))
