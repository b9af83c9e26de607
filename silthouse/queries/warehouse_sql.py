"""DuckDB SQL equivalents of the end-to-end warehouse runs."""

from silthouse.queries.common_sql import (
    INITIAL_WATERMARK,
    VERSIONED_TABLES,
    union_over_tables,
    history_of,
    last_loaded,
)

WAREHOUSE_INITIAL_LOAD = union_over_tables("""
    SELECT '{table}' AS table_name, count(*) AS source_rows,
        count(*) FILTER ({watermark} > {floor}) AS bronze_rows, bronze_rows AS silver_rows,
        if('{table}' = 'dim_date', NULL, bronze_rows) AS gold_rows, gold_rows AS current_rows,
        greatest(max({watermark}), {floor}) AS stored_watermark
    FROM {table}""")

REBUILD_FROM_BRONZE = union_over_tables(
    """
    SELECT '{archive}' AS table_name, {key} AS key_id, {watermark} AS watermark, is_current,
        active_start_date_time, active_end_date_time
    FROM {history}""",
    VERSIONED_TABLES,
)

RETIRE_DELETED_KEYS = union_over_tables(
    """
    SELECT DISTINCT '{table}' AS table_name, {key} AS key_id,
        {key} IN (SELECT {key} FROM {table}) AS in_silver,
        {key} IN (SELECT {key} FROM {table}) AS is_current,
        if({key} IN (SELECT {key} FROM {table}), NULL, TIMESTAMP '2025-10-10 02:00:00')
            AS active_end_date_time
    FROM {archive}""",
    VERSIONED_TABLES,
)

REPORT_FROM_STORED_LAYERS = f"""
    WITH versions AS (
        SELECT *, active_start_date_time::DATE AS first_day,
            coalesce(active_end_date_time::DATE, DATE '2025-10-10') AS last_day
        FROM {history_of("dim_user")}),
    listening AS (
        SELECT user_id, count(*) AS plays, count(DISTINCT replace(track_name, '-', ' ')) AS names
        FROM {last_loaded("bronze_stream", "stream_id")}
            LEFT JOIN {last_loaded("bronze_track", "track_id")} USING (track_id)
        GROUP BY user_id)
    SELECT user_id, max(user_name) FILTER (is_current) AS user_name, count(*) AS versions,
        string_agg(coalesce(subscription_type, ''), ',' ORDER BY active_start_date_time)
            AS plan_history,
        count(*) FILTER (DATE '2025-10-07' BETWEEN first_day AND last_day) AS versions_on_date,
        avg(last_day - first_day) AS avg_version_days,
        coalesce(max(plays), 0) AS plays, coalesce(max(names), 0) AS track_names
    FROM versions LEFT JOIN listening USING (user_id) GROUP BY user_id"""

ONBOARD_NEW_TABLE = f"""
    WITH taken AS (
        SELECT *, ts > TIMESTAMP '2024-01-16' AS second_run FROM events WHERE ts > {INITIAL_WATERMARK}
        QUALIFY row_number() OVER (
            PARTITION BY user_id, second_run
            ORDER BY ts DESC, event_id DESC, event_type DESC NULLS LAST) = 1)
    SELECT event_type, count(*) FILTER (is_last) AS current_versions,
        count(*) FILTER (NOT is_last) AS expired_versions
    FROM (SELECT *, ts = max(ts) OVER (PARTITION BY user_id) AS is_last FROM taken)
    GROUP BY event_type"""
