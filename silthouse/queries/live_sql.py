"""DuckDB reference SQL for the expected output of the streaming queries."""

from silthouse.queries.common_sql import last_loaded

STREAMING_DROP_REDELIVERIES = """
    SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_loaded_at
    FROM bronze_stream GROUP BY ALL"""

STREAMING_HOURLY_ACTIVITY = """
    SELECT date_trunc('hour', stream_timestamp) AS hour_start, device_type, count(*) AS plays,
        sum(listen_duration)::BIGINT AS listen_seconds
    FROM fact_stream WHERE stream_timestamp IS NOT NULL GROUP BY ALL"""

STREAMING_LISTENING_SESSIONS = """
    WITH marked AS (
        SELECT *, coalesce(
            stream_timestamp > lag(stream_timestamp) OVER w + INTERVAL 30 MINUTES, true) AS opens
        FROM fact_stream WHERE user_id IS NOT NULL AND stream_timestamp IS NOT NULL
        WINDOW w AS (PARTITION BY user_id ORDER BY stream_timestamp)),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY stream_timestamp) AS number
        FROM marked)
    SELECT user_id, min(stream_timestamp) AS session_start, max(stream_timestamp) AS session_end,
        count(*) AS plays, sum(listen_duration)::BIGINT AS listen_seconds
    FROM numbered GROUP BY user_id, number"""

STREAMING_TRACK_TOTALS = f"""
    SELECT track_id, count(*) AS plays, sum(coalesce(listen_duration, 0))::BIGINT AS listen_seconds
    FROM {last_loaded("bronze_stream", "stream_id")} GROUP BY track_id"""

STREAMING_LATE_TRACK_BACKFILL = """
    WITH first_plays AS (
        SELECT * FROM bronze_stream
        QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY loaded_at) = 1),
    resolved AS (
        SELECT stream_id, track_id,
            if(arrived IS NULL, NULL, greatest(loaded_at, arrived)) AS resolved_at
        FROM first_plays
        LEFT JOIN (SELECT track_id, min(loaded_at) AS arrived FROM bronze_track GROUP BY ALL)
            USING (track_id))
    SELECT r.*, t.artist_id
    FROM resolved r ASOF LEFT JOIN bronze_track t
        ON r.track_id = t.track_id AND r.resolved_at >= t.loaded_at"""
