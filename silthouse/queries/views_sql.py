"""DuckDB SQL equivalents of the view and storage layout queries."""

from silthouse.queries.common_sql import CLEANED_SUBQUERIES, last_loaded

BUSINESS_VIEW = f"""
    SELECT p.stream_id, p.listen_duration, u.user_id, u.user_name, t.track_id, t.track_name
    FROM {last_loaded("bronze_stream", "stream_id")} p
    LEFT JOIN {last_loaded(CLEANED_SUBQUERIES["dim_user"], "user_id")} u ON p.user_id = u.user_id
    LEFT JOIN {last_loaded(CLEANED_SUBQUERIES["dim_track"], "track_id")} t ON p.track_id = t.track_id"""

SNOWFLAKE_VIEW = """
    SELECT stream_id, listen_duration, device_type, user_name, u.country AS user_country,
        subscription_type, track_name, album_name, artist_name, genre, cal_date, weekday
    FROM fact_stream
    LEFT JOIN dim_user u USING (user_id) LEFT JOIN dim_track USING (track_id)
    LEFT JOIN dim_artist USING (artist_id) LEFT JOIN dim_date USING (date_key)"""

CALENDAR_DIMENSION = """
    WITH days AS (
        SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d
        FROM (
            SELECT release_date AS d FROM dim_track
            UNION ALL SELECT stream_timestamp::DATE FROM fact_stream))
    SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS cal_date, day(d)::INT AS cal_day,
        month(d)::INT AS cal_month, year(d)::INT AS cal_year, dayname(d) AS weekday
    FROM days"""

PARTITIONED_FACT_WRITE = """
    SELECT year(stream_timestamp)::INT AS play_year, month(stream_timestamp)::INT AS play_month,
        count(*) AS row_count, sum(listen_duration)::BIGINT AS listen_seconds,
        min(stream_timestamp) AS first_play, max(stream_timestamp) AS last_play
    FROM fact_stream GROUP BY ALL"""

Z_ORDERED_PLAYS = "SELECT * FROM fact_stream"
