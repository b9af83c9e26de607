"""DuckDB reference SQL for the history queries."""

from silthouse.queries import common_sql as sql

_USERS = sql.history_of("dim_user")

_CHANGE_LOG = sql.last_loaded("bronze_user", "user_id, updated_at")

HISTORY_FROM_CHANGE_LOG = f"""
    SELECT *
    FROM {sql.versions(_CHANGE_LOG, "user_id", "country, subscription_type", at="updated_at")}"""

CURRENT_USER_VERSIONS = f"""
    SELECT * EXCLUDE (is_current, active_end_date_time) FROM {_USERS} WHERE is_current"""

USERS_AS_OF_DATE = f"""
    SELECT * FROM {_USERS}
    WHERE active_start_date_time < TIMESTAMP '2025-10-08'
        AND (is_current OR active_end_date_time >= TIMESTAMP '2025-10-07')"""

PLAYS_AS_OF_INSTANT = f"""
    SELECT * EXCLUDE (is_current)
    FROM {sql.versions("bronze_stream", "stream_id", sql.VALUE_COLUMNS["fact_stream"])}
    WHERE active_start_date_time <= TIMESTAMP '2025-10-01 02:00:00'
        AND (is_current OR active_end_date_time > TIMESTAMP '2025-10-01 02:00:00')"""

USER_KEY_HISTORY = f"""
    SELECT user_id, user_name, subscription_type, {sql.VALIDITY} FROM {_USERS} WHERE user_id = 2"""

HISTORY_METRICS = f"""
    SELECT count(*) AS total_versions, count(DISTINCT user_id) AS unique_users,
        count(*) FILTER (is_current) AS current_versions,
        count(*) FILTER (NOT is_current) AS historical_versions,
        avg(coalesce(active_end_date_time::DATE, DATE '2025-10-10') - active_start_date_time::DATE)
            AS avg_version_days
    FROM {_USERS}"""

VALIDITY_PERIOD_AUDIT = f"""
    WITH periods AS (
        SELECT user_id, start_date, end_date,
            lead(start_date) OVER (PARTITION BY user_id ORDER BY start_date) AS next_start
        FROM {sql.last_loaded("bronze_user", "user_id, start_date")} WHERE start_date IS NOT NULL)
    SELECT * FROM (
        SELECT user_id, start_date, unnest([
            if(end_date < start_date, 'inverted', NULL),
            if(end_date IS NULL AND next_start IS NOT NULL, 'unclosed', NULL),
            if(end_date > next_start, 'overlap', NULL),
            if(end_date < next_start, 'gap', NULL)]) AS fault, end_date, next_start
        FROM periods)
    WHERE fault IS NOT NULL"""

ASSIGN_SURROGATE_KEYS = """
    SELECT *, row_number() OVER (ORDER BY loaded_at, stream_id) AS factstream_sk
    FROM (SELECT DISTINCT stream_id, loaded_at FROM bronze_stream)"""

POINT_IN_TIME_STAR = """
    SELECT stream_id, stream_timestamp, u.subscription_type, u.country AS user_country,
        t.artist_id, a.genre
    FROM fact_stream p
    ASOF LEFT JOIN bronze_user u ON p.user_id = u.user_id AND stream_timestamp >= u.loaded_at
    ASOF LEFT JOIN bronze_track t ON p.track_id = t.track_id AND stream_timestamp >= t.loaded_at
    ASOF LEFT JOIN bronze_artist a
        ON t.artist_id = a.artist_id AND stream_timestamp >= a.loaded_at"""

COLUMN_CHANGE_LOG = " UNION ALL ".join(
    f"""(
    SELECT track_id, loaded_at AS changed_at, '{name}' AS column_name,
        lag({name}::VARCHAR) OVER w AS old_value, {name}::VARCHAR AS new_value
    FROM (SELECT DISTINCT * FROM bronze_track)
    WINDOW w AS (PARTITION BY track_id ORDER BY loaded_at)
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value)"""
    for name in (
        "track_name",
        "artist_id",
        "album_name",
        "duration_sec",
        "release_date",
    )
)

PLAN_TRANSITIONS = """
    WITH moves AS (
        SELECT user_id, date_trunc('month', loaded_at)::DATE AS month_start,
            lag(subscription_type) OVER w AS from_plan, subscription_type AS to_plan
        FROM (SELECT DISTINCT * FROM bronze_user)
        WINDOW w AS (PARTITION BY user_id ORDER BY loaded_at)
        QUALIFY row_number() OVER w > 1 AND from_plan IS DISTINCT FROM to_plan)
    SELECT month_start, from_plan, to_plan, count(*) AS transitions,
        count(DISTINCT user_id) AS users
    FROM moves GROUP BY ALL"""

DAILY_PLAN_HEADCOUNT = """
    WITH states AS (
        SELECT *, lead(loaded_at::DATE, 1, DATE 'infinity')
            OVER (PARTITION BY user_id ORDER BY loaded_at) AS replaced_on
        FROM (SELECT DISTINCT * FROM bronze_user))
    SELECT cal_date, subscription_type, count(*) AS active_users
    FROM (SELECT DISTINCT cal_date FROM dim_date)
    JOIN states ON loaded_at::DATE <= cal_date AND cal_date < replaced_on
    WHERE end_date IS NULL GROUP BY ALL"""

STALE_ARTIST_AUDIT = f"""
    SELECT stream_id, track_id, p.artist_id AS stamped_artist_id, t.artist_id AS current_artist_id
    FROM {sql.last_loaded(sql.CLEANED_SUBQUERIES["fact_stream"], "stream_id")} p
    LEFT JOIN {sql.last_loaded("bronze_track", "track_id")} t USING (track_id)
    WHERE p.artist_id IS DISTINCT FROM t.artist_id"""
