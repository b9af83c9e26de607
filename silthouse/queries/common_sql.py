"""Shared DuckDB SQL fragments for building the jobs' expected results."""

INITIAL_WATERMARK = "TIMESTAMP '1900-01-01'"

# Source table -> (bronze archive, key column, watermark column).
TABLES = {
    "dim_user": ("bronze_user", "user_id", "updated_at"),
    "dim_artist": ("bronze_artist", "artist_id", "updated_at"),
    "dim_track": ("bronze_track", "track_id", "updated_at"),
    "dim_date": ("bronze_date", "date_key", "cal_date"),
    "fact_stream": ("bronze_stream", "stream_id", "stream_timestamp"),
}
VERSIONED_TABLES = [name for name in TABLES if name != "dim_date"]

# The non-key columns of each source table.
VALUE_COLUMNS = {
    "dim_user": "user_name, country, subscription_type, start_date, end_date, updated_at",
    "dim_artist": "artist_name, genre, country, updated_at",
    "dim_track": "track_name, artist_id, album_name, duration_sec, release_date, updated_at",
    "dim_date": "cal_date, cal_day, cal_month, cal_year, weekday",
    "fact_stream": "user_id, track_id, date_key, listen_duration, device_type, stream_timestamp",
}
CLEANED_VALUE_COLUMNS = VALUE_COLUMNS | {
    "dim_track": VALUE_COLUMNS["dim_track"] + ", duration_flag",
    "fact_stream": VALUE_COLUMNS["fact_stream"] + ", artist_id",
}
VALIDITY = "is_current, active_start_date_time, active_end_date_time"

DURATION_FLAG = """
    CASE WHEN duration_sec <= 150 THEN 'low' WHEN duration_sec < 300 THEN 'medium'
        ELSE 'high' END"""


def upper(column: str) -> str:
    """Uppercase a column, expanding sharp s to SS first since DuckDB maps characters one to one."""
    return f"upper(replace({column}, 'ß', 'SS')) AS {column}"


CLEANED_SUBQUERIES = {
    "dim_user": f"(SELECT * REPLACE ({upper('user_name')}) FROM bronze_user)",
    "dim_artist": f"(SELECT * REPLACE ({upper('artist_name')}) FROM bronze_artist)",
    "dim_track": f"""(
        SELECT * REPLACE (replace(track_name, '-', ' ') AS track_name),
            {DURATION_FLAG} AS duration_flag
        FROM bronze_track)""",
    "fact_stream": """(
        SELECT p.*, t.artist_id
        FROM bronze_stream p ASOF LEFT JOIN (SELECT DISTINCT * FROM bronze_track) t
            ON p.track_id = t.track_id AND p.loaded_at >= t.loaded_at)""",
}


def union_over_tables(template: str, table_names=TABLES) -> str:
    """Render a query template for each table and combine the results with UNION ALL."""
    return " UNION ALL ".join(
        f"({template.format(**_pieces(name))})" for name in table_names
    )


def last_loaded(table: str, key: str) -> str:
    return f"""(
        SELECT * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY loaded_at DESC) = 1)"""


def flag_changes(
    relation: str, keys: str, value_columns: str, at: str = "loaded_at"
) -> str:
    """Deduplicate rows and flag those that are first for their key or differ from the previous row."""
    return f"""(
        SELECT *, row_number() OVER w = 1 AS is_first,
            is_first OR row({value_columns}) IS DISTINCT FROM lag(row({value_columns})) OVER w AS changed
        FROM (SELECT DISTINCT * FROM {relation})
        WINDOW w AS (PARTITION BY {keys} ORDER BY {at}))"""


def versions(
    relation: str, keys: str, value_columns: str, at: str = "loaded_at"
) -> str:
    return f"""(
        SELECT {keys}, {value_columns}, lead({at}) OVER w IS NULL AS is_current,
            {at} AS active_start_date_time, lead({at}) OVER w AS active_end_date_time
        FROM {flag_changes(relation, keys, value_columns, at)}
        WHERE changed
        WINDOW w AS (PARTITION BY {keys} ORDER BY {at}))"""


def history_of(table: str) -> str:
    return versions(
        CLEANED_SUBQUERIES[table], TABLES[table][1], CLEANED_VALUE_COLUMNS[table]
    )


def hash_diff(table: str) -> str:
    string_exprs = [
        f"coalesce({name}::VARCHAR, '')"
        for name in CLEANED_VALUE_COLUMNS[table].split(", ")
    ]
    return f"sha256(concat_ws('~', {', '.join(string_exprs)})) AS hash_diff"


def _pieces(table: str) -> dict[str, str]:
    archive, key, watermark = TABLES[table]
    fragments = {
        "table": table,
        "archive": archive,
        "key": key,
        "watermark": watermark,
        "values": VALUE_COLUMNS[table],
        "floor": INITIAL_WATERMARK,
        "last_loaded": last_loaded(archive, key),
    }
    if table in VERSIONED_TABLES:
        fragments["deliveries"] = flag_changes(
            CLEANED_SUBQUERIES[table], key, CLEANED_VALUE_COLUMNS[table]
        )
        fragments["history"] = history_of(table)
    return fragments
