"""DuckDB SQL for the expected gold load results. Surrogate keys are arbitrary and omitted."""

from silthouse.queries import common_sql as sql


def _versions(table: str) -> str:
    return f"""
        SELECT * EXCLUDE ({sql.VALIDITY}), {sql.hash_diff(table)},
            active_start_date_time AS ingested_at, {sql.VALIDITY}
        FROM {sql.history_of(table)}"""


USER_VERSIONS = _versions("dim_user")
ARTIST_VERSIONS = _versions("dim_artist")
TRACK_VERSIONS = _versions("dim_track")
PLAY_VERSIONS = _versions("fact_stream")

GOLD_LAYER_LOAD = sql.union_over_tables(
    """
    SELECT '{archive}' AS table_name, loaded_at,
        count(*) FILTER (changed) AS opened, count(*) FILTER (changed AND NOT is_first) AS expired,
        sum(opened) OVER (ORDER BY loaded_at)::BIGINT AS gold_rows,
        sum(opened - expired) OVER (ORDER BY loaded_at)::BIGINT AS current_rows
    FROM {deliveries} GROUP BY loaded_at""",
    sql.VERSIONED_TABLES,
)

_LAST_PLAY_PER_LOAD = """(
    SELECT * FROM bronze_stream
    QUALIFY row_number() OVER (
        PARTITION BY user_id, device_type, loaded_at
        ORDER BY stream_timestamp DESC, stream_id DESC) = 1)"""

HISTORY_COMPOSITE_KEY = f"""
    SELECT * FROM {sql.versions(_LAST_PLAY_PER_LOAD, "user_id, device_type", "track_id")}"""

_USER_CONTENT = sql.VALUE_COLUMNS["dim_user"].removesuffix(", updated_at")
_ACCEPTED_USERS = f"""(
    SELECT * FROM {sql.CLEANED_SUBQUERIES["dim_user"]}
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY user_id ORDER BY loaded_at))"""

HISTORY_WITH_TABLE_OPTIONS = f"""
    SELECT user_id, {sql.VALUE_COLUMNS["dim_user"]}, loaded_at AS ingested_at,
        lead(loaded_at) OVER w IS NULL AS is_current,
        updated_at AS active_start_date_time, lead(updated_at) OVER w AS active_end_date_time
    FROM {sql.flag_changes(_ACCEPTED_USERS, "user_id", _USER_CONTENT)}
    WHERE changed WINDOW w AS (PARTITION BY user_id ORDER BY loaded_at)"""

GOLD_CATCH_UP_LOAD = f"""
    WITH runs AS (
        SELECT unnest(['2025-09-01', '2025-10-02', '2025-10-03', '2025-10-10'])::TIMESTAMP AS run),
    taken AS (
        SELECT * FROM {sql.history_of("dim_user")} ASOF JOIN runs ON active_start_date_time <= run
        WHERE active_end_date_time IS NULL OR active_end_date_time > run)
    SELECT user_id, {sql.VALUE_COLUMNS["dim_user"]}, lead(run) OVER w IS NULL AS is_current,
        run AS active_start_date_time, lead(run) OVER w AS active_end_date_time
    FROM taken WINDOW w AS (PARTITION BY user_id ORDER BY run)"""
