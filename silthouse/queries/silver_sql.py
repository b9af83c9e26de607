"""DuckDB SQL equivalents of the silver loads."""

from silthouse.queries.common_sql import (
    VALIDITY,
    VERSIONED_TABLES,
    union_over_tables,
    hash_diff,
    history_of,
)


def _current_rows_sql(table: str) -> str:
    return f"""
        SELECT * EXCLUDE ({VALIDITY}), {hash_diff(table)}, active_start_date_time AS ingested_at
        FROM {history_of(table)} WHERE is_current"""


SILVER_USER_LOAD = _current_rows_sql("dim_user")
SILVER_ARTIST_LOAD = _current_rows_sql("dim_artist")
SILVER_TRACK_LOAD = _current_rows_sql("dim_track")
SILVER_FACT_LOAD = _current_rows_sql("fact_stream")

SILVER_DATE_LOAD = f"""
    SELECT * EXCLUDE (loaded_at), {hash_diff("dim_date")}, loaded_at AS ingested_at
    FROM bronze_date"""

_UPSERT_COUNTS = """
    SELECT '{archive}' AS table_name, loaded_at,
        (SELECT count(*) FROM {archive} a WHERE a.loaded_at = d.loaded_at) AS rows_read,
        count(*) FILTER (is_first) AS inserted,
        count(*) FILTER (changed AND NOT is_first) AS updated,
        count(*) FILTER (NOT changed) AS unchanged
    FROM {deliveries} d GROUP BY loaded_at"""

SILVER_LAYER_LOAD = f"""
    SELECT *, sum(inserted) OVER (PARTITION BY table_name ORDER BY loaded_at)::BIGINT AS silver_rows
    FROM (
        {union_over_tables(_UPSERT_COUNTS, VERSIONED_TABLES)}
        UNION ALL
        SELECT 'bronze_date', loaded_at, count(*), count(*), 0, 0
        FROM bronze_date GROUP BY loaded_at)"""
