"""Tests that approximate results stay within their stated error bounds."""

from datetime import datetime

import pytest

from silthouse.queries import reports, reports_sql, views
from tests.support import connect_duckdb


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, large_data, data_dirs):
    return {"large": large_data, "awkward": data_dirs[1], "empty": data_dirs[2]}[
        request.param
    ]


def test_listener_estimates_are_within_five_percent(spark, data_dir):
    rows = connect_duckdb(data_dir).sql(reports_sql.EXACT_ARTIST_LISTENERS).fetchall()
    expected = {row[:3]: pytest.approx(row[3], rel=0.05, abs=1) for row in rows}
    estimates = reports.approx_artist_listeners(spark, data_dir).collect()
    assert len(estimates) == len(expected)
    assert {row[:3]: row.listeners for row in estimates} == expected


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    durations_sql = """
        SELECT device_type, list(listen_duration) FROM fact_stream
        WHERE listen_duration IS NOT NULL GROUP BY ALL"""
    durations = dict(connect_duckdb(data_dir).sql(durations_sql).fetchall())
    rows = reports.approx_listen_quantiles(spark, data_dir).collect()
    assert {row.device_type: row.plays for row in rows} == {
        d: len(v) for d, v in durations.items()
    }
    for row in rows:
        values = durations[row.device_type]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.001
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.001
            ) * len(values)


def test_column_statistics_are_exact_except_distinct_counts(spark, data_dir):
    def format_value(value):
        return (
            value.isoformat(" ", "microseconds")
            if isinstance(value, datetime)
            else str(value)
        )

    rows = views.column_statistics(spark, data_dir).collect()
    connection = connect_duckdb(data_dir)
    assert len(rows) == 14
    for row in rows:
        column = connection.sql(
            f"SELECT {row.column_name} FROM {row.table_name}"
        ).fetchall()
        values = [value for (value,) in column if value is not None]
        assert (row.row_count, row.null_count) == (
            len(column),
            len(column) - len(values),
        )
        assert row.distinct_count == pytest.approx(len(set(values)), rel=0.1, abs=1)
        if not values:
            expected_bounds = None, None, None
        elif isinstance(values[0], str):
            expected_bounds = None, None, max(map(len, values))
        else:
            expected_bounds = format_value(min(values)), format_value(max(values)), None
        assert (row.min_value, row.max_value, row.max_length) == expected_bounds
