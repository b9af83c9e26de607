"""DuckDB SQL equivalents of the monitoring and data quality checks."""

from silthouse.queries.common_sql import (
    TABLES,
    VALUE_COLUMNS,
    VERSIONED_TABLES,
    union_over_tables,
    history_of,
)

ROW_COUNTS_BY_LAYER = f"""
    SELECT 'Bronze' AS layer, count(*) AS row_count FROM bronze_user
    UNION ALL SELECT 'Silver', count(DISTINCT user_id) FROM bronze_user
    UNION ALL SELECT 'Gold', count(*) FROM {history_of("dim_user")}"""

ROW_COUNTS_BY_TABLE = union_over_tables("""
    SELECT '{table}' AS table_name, count(*) AS record_count FROM {table}""")

CHANGE_COUNTS = "SELECT " + ", ".join(
    f"(SELECT count(*) FROM dim_{name} WHERE updated_at > TIMESTAMP '2025-10-08') AS {name}_changes"
    for name in ("user", "artist", "track")
)

RECENT_UPDATES = union_over_tables(
    """
    SELECT '{table}' AS table_name, count(*) AS recent_updates FROM {table}
    WHERE updated_at >= TIMESTAMP '2025-10-09 02:00:00'""",
    ["dim_user", "dim_artist"],
)

WATERMARK_REPORT = union_over_tables(
    "SELECT '{table}' AS table_name, max({watermark}) AS max_watermark FROM {table}",
    VERSIONED_TABLES,
)

DAILY_VOLUME_ANOMALIES = """
    WITH counts AS (SELECT stream_timestamp::DATE AS d, count(*) AS n FROM fact_stream GROUP BY 1),
    days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM counts)
    SELECT d AS play_date, plays,
        if(count(*) OVER w = 14, avg(plays) OVER w, NULL) AS baseline_mean,
        if(count(*) OVER w = 14, stddev_samp(plays) OVER w, NULL) AS baseline_stddev,
        coalesce(abs(plays - baseline_mean) > 3 * baseline_stddev, false) AS is_anomaly
    FROM (SELECT d, coalesce(n, 0) AS plays FROM days LEFT JOIN counts USING (d))
    WINDOW w AS (ORDER BY d ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)"""

NULL_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS null_count
    FROM {table}"""
    for table, (_, key, _) in TABLES.items()
    for column in (key, *VALUE_COLUMNS[table].split(", "))
)

DOMAIN_CHECK = """
    SELECT subscription_type, count(*) AS user_count,
        coalesce(subscription_type IN ('Free', 'Premium', 'Family'), false) AS is_allowed
    FROM dim_user GROUP BY subscription_type"""


def _is_orphan(column: str, parent: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{column} = c.{column})"


ORPHAN_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS key_column, '{parent}' AS parent_table,
        count(*) AS child_rows, count(*) FILTER ({_is_orphan(column, parent)}) AS orphan_rows
    FROM {child} c"""
    for child, column, parent in (
        ("dim_track", "artist_id", "dim_artist"),
        ("fact_stream", "user_id", "dim_user"),
        ("fact_stream", "track_id", "dim_track"),
        ("fact_stream", "date_key", "dim_date"),
    )
)

QUARANTINE_ORPHAN_PLAYS = f"""
    SELECT * FROM (
        SELECT *, concat_ws(',',
            if({_is_orphan("user_id", "dim_user")}, 'user_id', NULL),
            if({_is_orphan("track_id", "dim_track")}, 'track_id', NULL),
            if({_is_orphan("date_key", "dim_date")}, 'date_key', NULL)) AS broken_columns
        FROM fact_stream c)
    WHERE broken_columns != ''"""

MISSED_ROWS_AUDIT = union_over_tables(
    """
    SELECT '{table}' AS table_name, coalesce(s.id, b.id) AS key_id,
        CASE WHEN s.id IS NULL THEN 'deleted' WHEN mark IS NULL THEN 'null_watermark'
            WHEN b.id IS NULL THEN 'never_landed' ELSE 'differs' END AS problem
    FROM (SELECT {key} AS id, row({values}) AS content, {watermark} AS mark FROM {table}) s
    FULL JOIN (SELECT {key} AS id, row({values}) AS content FROM {last_loaded}) b ON s.id = b.id
    WHERE s.content IS DISTINCT FROM b.content
        AND (mark IS NULL
            OR mark <= (SELECT coalesce(max({watermark}), {floor}) FROM {archive}))""",
    VERSIONED_TABLES,
)

REDELIVERY_AUDIT = """
    WITH compared AS (
        SELECT *, (
            SELECT max(stream_timestamp) FROM bronze_stream e
            WHERE e.stream_id = b.stream_id AND e.loaded_at < b.loaded_at) AS seen
        FROM bronze_stream b)
    SELECT loaded_at, count(*) AS rows_read, count(*) - count(DISTINCT stream_id) AS extra_copies,
        count(DISTINCT stream_id) FILTER (seen IS NULL) AS new_keys,
        count(DISTINCT stream_id) FILTER (stream_timestamp > seen) AS newer_rows,
        count(DISTINCT stream_id) FILTER (stream_timestamp = seen) AS repeated_rows,
        count(DISTINCT stream_id) FILTER (stream_timestamp < seen) AS stale_rows
    FROM compared GROUP BY loaded_at"""
