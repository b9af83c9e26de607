"""DuckDB SQL equivalents of the listening and subscription reports."""

from silthouse.queries.common_sql import DURATION_FLAG

MOST_ACTIVE_USERS = """
    SELECT user_name, country, subscription_type, count(*) AS total_streams,
        sum(listen_duration)::BIGINT AS total_listen_seconds
    FROM fact_stream JOIN dim_user USING (user_id)
    GROUP BY ALL ORDER BY 4 DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 10"""

MOST_POPULAR_ARTISTS = """
    SELECT artist_name, genre, country, count(DISTINCT track_id) AS track_count,
        count(stream_id) AS stream_count
    FROM dim_artist JOIN dim_track USING (artist_id) LEFT JOIN fact_stream USING (track_id)
    GROUP BY ALL ORDER BY 5 DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 10"""

SUBSCRIPTION_SHARE = """
    WITH plans AS (
        SELECT subscription_type, count(*) FILTER (end_date IS NULL) AS user_count,
            sum(count(*)) OVER () AS everyone
        FROM dim_user GROUP BY subscription_type)
    SELECT subscription_type, user_count,
        ((20000 * user_count + everyone) // (2 * everyone) / 100)::DECIMAL(5, 2) AS percentage
    FROM plans WHERE user_count > 0"""

ACTIVITY_BY_DEVICE = """
    SELECT device_type, count(*) AS stream_count, avg(listen_duration) AS avg_duration_seconds,
        sum(listen_duration) / 3600 AS total_hours
    FROM fact_stream GROUP BY ALL"""

MONTHLY_GENRE_REPORT = """
    SELECT cal_year, cal_month, genre, count(*) AS plays, count(DISTINCT user_id) AS listeners,
        sum(listen_duration) / 3600 AS total_hours
    FROM fact_stream LEFT JOIN dim_date USING (date_key)
    LEFT JOIN dim_track USING (track_id) LEFT JOIN dim_artist USING (artist_id)
    GROUP BY ALL"""

COUNTRY_TRACK_CHART = """
    WITH counts AS (
        SELECT country, date_trunc('month', stream_timestamp)::DATE AS month_start, track_id,
            track_name, count(*) AS plays
        FROM fact_stream JOIN dim_user USING (user_id) JOIN dim_track USING (track_id)
        WHERE stream_timestamp IS NOT NULL GROUP BY ALL)
    SELECT country, month_start,
        row_number() OVER (PARTITION BY country, month_start ORDER BY plays DESC, track_id)::INT
            AS chart_position,
        track_id, track_name, plays
    FROM counts QUALIFY chart_position <= 10"""

LISTENING_BY_DURATION_FLAG = f"""
    SELECT {DURATION_FLAG} AS duration_flag, device_type, count(*) AS plays,
        count(DISTINCT track_id) AS tracks,
        count(*) FILTER (listen_duration >= duration_sec) AS completed_plays,
        avg(listen_duration) AS avg_listen_seconds
    FROM fact_stream JOIN dim_track USING (track_id) GROUP BY ALL"""

EXACT_ARTIST_LISTENERS = """
    SELECT artist_id, month_start, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM (SELECT *, date_trunc('month', stream_timestamp)::DATE AS month_start FROM fact_stream)
    JOIN dim_track USING (track_id)
    WHERE user_id IS NOT NULL AND stream_timestamp IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY GROUPING SETS ((artist_id, month_start), (artist_id))"""

APPROX_LISTEN_QUANTILES = """
    WITH ranked AS (
        SELECT *, count(*) OVER (PARTITION BY device_type) AS plays,
            100 * row_number() OVER (PARTITION BY device_type ORDER BY listen_duration) AS reached
        FROM fact_stream WHERE listen_duration IS NOT NULL)
    SELECT device_type, plays, min(listen_duration) FILTER (reached >= 50 * plays) AS p50,
        min(listen_duration) FILTER (reached >= 90 * plays) AS p90,
        min(listen_duration) FILTER (reached >= 99 * plays) AS p99
    FROM ranked GROUP BY device_type, plays"""
