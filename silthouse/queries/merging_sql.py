"""DuckDB reference SQL for the change detection and merge queries."""

from silthouse.queries import common_sql as sql

_USER_VALUES = sql.VALUE_COLUMNS["dim_user"].split(", ")
_PLAY_VALUES = sql.VALUE_COLUMNS["fact_stream"]

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(s.{c} IS DISTINCT FROM t.{c}, '{c}', NULL)" for c in _USER_VALUES
)

DETECT_USER_CHANGES = f"""
    WITH compared AS (
        SELECT coalesce(s.user_id, t.user_id) AS user_id, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS names,
            CASE WHEN t.user_id IS NULL THEN 'insert' WHEN s.user_id IS NULL THEN 'absent'
                WHEN names = '' THEN 'unchanged' ELSE 'update' END AS change_type
        FROM (SELECT * REPLACE ({sql.upper("user_name")}) FROM dim_user) s
        FULL JOIN {sql.last_loaded(sql.CLEANED_SUBQUERIES["dim_user"], "user_id")} t ON s.user_id = t.user_id)
    SELECT user_id, change_type, if(change_type = 'update', names, NULL) AS changed_columns
    FROM compared"""

_USER_CONTENT = ", ".join(_USER_VALUES[:-1])
_USER_STRING_CASTS = ", ".join(f"{name}::VARCHAR" for name in _USER_VALUES[:-1])

UNAMBIGUOUS_ROW_HASH = f"""
    SELECT user_id, loaded_at, sha256(to_json([{_USER_STRING_CASTS}])::VARCHAR) AS row_hash, changed
    FROM {sql.flag_changes("bronze_user", "user_id", _USER_CONTENT)}"""

_COMPOSITE_KEY = "user_id, track_id, device_type"
_LAST_PLAY_PER_LOAD = f"""(
    SELECT * FROM bronze_stream
    QUALIFY row_number() OVER (
        PARTITION BY {_COMPOSITE_KEY}, loaded_at
        ORDER BY stream_timestamp DESC, stream_id DESC) = 1)"""
_COMPOSITE_VALUES = "stream_id, listen_duration, stream_timestamp"

UPSERT_COMPOSITE_KEY = f"""
    SELECT * EXCLUDE ({sql.VALIDITY}), active_start_date_time AS ingested_at
    FROM {sql.versions(_LAST_PLAY_PER_LOAD, _COMPOSITE_KEY, _COMPOSITE_VALUES)} WHERE is_current"""

UPSERT_OUT_OF_ORDER = """
    SELECT * FROM bronze_stream
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, loaded_at DESC) = 1"""

INSERT_IF_ABSENT_LOAD = """
    SELECT * EXCLUDE (loaded_at), loaded_at AS ingested_at FROM bronze_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY loaded_at) = 1"""

FULL_RELOAD_AFTER_RESET = f"""
    WITH stored AS {sql.last_loaded("bronze_stream", "stream_id")},
    extracted AS (SELECT * FROM fact_stream WHERE stream_timestamp > {sql.INITIAL_WATERMARK}),
    written AS (SELECT * FROM extracted EXCEPT SELECT stream_id, {_PLAY_VALUES} FROM stored)
    SELECT *, TIMESTAMP '2025-10-10 02:00:00' AS ingested_at,
        if(stream_id IN (SELECT stream_id FROM stored), 'updated', 'inserted') AS outcome
    FROM written
    UNION ALL
    SELECT *, if(stream_id IN (SELECT stream_id FROM extracted), 'unchanged', 'not_extracted')
    FROM stored ANTI JOIN written USING (stream_id)"""

_LAST_VALUES = ", ".join(
    f"""if(count(*) FILTER (list_contains(e.set_columns, '{c}')) > 0,
        arg_max_null(e.{c}, e.edit_id) FILTER (list_contains(e.set_columns, '{c}')),
        first(u.{c})) AS {c}""" for c in _USER_VALUES
)

APPLY_PARTIAL_UPDATES = f"""
    SELECT u.user_id, {_LAST_VALUES}, count(e.edit_id) AS edits_matched
    FROM dim_user u LEFT JOIN user_edits e ON e.user_id = u.user_id AND e.edit_kind = 'update'
    GROUP BY u.user_id"""

INSERT_NEW_KEYS = """
    SELECT edit_id, user_id,
        CASE WHEN user_id IS NULL THEN 'null_key'
            WHEN user_id IN (SELECT user_id FROM dim_user) THEN 'key_exists'
            WHEN edit_id > min(edit_id) OVER (PARTITION BY user_id) THEN 'repeated_key'
            ELSE 'inserted' END AS outcome
    FROM user_edits WHERE edit_kind = 'insert'"""

APPLY_EDIT_SCRIPT = f"""
    WITH u AS (
        SELECT * FROM dim_user
        UNION ALL BY NAME
        SELECT * FROM user_edits
        WHERE edit_id IN (SELECT edit_id FROM ({INSERT_NEW_KEYS}) WHERE outcome = 'inserted'))
    SELECT u.user_id, {_LAST_VALUES}
    FROM u LEFT JOIN user_edits e ON e.user_id = u.user_id AND e.edit_kind = 'update'
        AND (u.edit_id IS NULL OR e.edit_id > u.edit_id)
    GROUP BY u.user_id"""
