"""DuckDB reference SQL for the ingestion jobs."""

from silthouse.queries.common_sql import INITIAL_WATERMARK, union_over_tables

SEED_WATERMARKS = union_over_tables("""
    WITH stored AS (
        SELECT if('{table}' = 'fact_stream', {floor}, coalesce(max({watermark}), {floor})) AS mark
        FROM {table})
    SELECT 'dbo' AS schema_name, '{table}' AS table_name, '{watermark}' AS watermark_column,
        mark AS last_watermark,
        (SELECT count(*) FROM {table} WHERE {watermark} > mark) AS pending_rows
    FROM stored""")

INGEST_SOURCE_TO_BRONZE = union_over_tables("""
    WITH marks AS (
        SELECT (SELECT coalesce(max({watermark}), {floor}) FROM {archive}) AS old_watermark,
            (SELECT coalesce(max({watermark}), {floor}) FROM {table}) AS new_watermark),
    counted AS (
        SELECT *, (SELECT count(*) FROM {table} WHERE {watermark} > old_watermark) AS rows_landed
        FROM marks)
    SELECT '{table}' AS table_name, *,
        if(rows_landed > 0, '{table}_' || strftime(new_watermark, '%Y%m%d%H%M%S'), NULL)
            AS batch_name,
        if(rows_landed > 0, new_watermark, old_watermark) AS stored_watermark
    FROM counted""")

LOOKBACK_EXTRACT = f"""
    WITH stored AS (SELECT coalesce(max(stream_timestamp), {INITIAL_WATERMARK}) FROM bronze_stream)
    SELECT *, stream_timestamp <= (FROM stored) AS is_late
    FROM (SELECT * FROM fact_stream EXCEPT SELECT * EXCLUDE (loaded_at) FROM bronze_stream)
    WHERE stream_timestamp > (FROM stored) - INTERVAL 72 HOURS"""

CHANGED_USERS_SINCE = """
    SELECT user_id, subscription_type, updated_at FROM dim_user
    WHERE updated_at > TIMESTAMP '2025-10-08'"""

NEW_ARTISTS_ABOVE_KEY = """
    SELECT artist_id, artist_name, genre FROM dim_artist
    WHERE artist_id > ALL (SELECT artist_id FROM bronze_artist)"""

BRONZE_LOAD_INVENTORY = union_over_tables("""
    SELECT '{archive}' AS table_name, loaded_at, count(*) AS row_count,
        count(DISTINCT {key}) AS distinct_keys, min({watermark})::TIMESTAMP AS min_watermark,
        max({watermark})::TIMESTAMP AS max_watermark
    FROM {archive} GROUP BY loaded_at""")

RESCUE_MALFORMED_VALUES = r"""
    WITH typed AS (
        SELECT DISTINCT track_id, loaded_at,
            duration_sec AS duration_text, release_date AS release_text, updated_at AS updated_text,
            if(regexp_full_match(duration_sec, ' *[+-]?[0-9]+ *'),
                try_cast(duration_sec AS INT), NULL) AS duration,
            if(regexp_full_match(release_date, ' *\d{4}-\d\d-\d\d *')
                    AND trim(release_date) >= '0001',
                try_cast(release_date AS DATE), NULL) AS released,
            if(regexp_full_match(updated_at,
                    ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *')
                    AND trim(updated_at) >= '0001',
                try_cast(trim(updated_at) AS TIMESTAMP), NULL) AS updated
        FROM track_feed),
    failed AS (
        SELECT *, map_from_entries(list_filter([
            ('duration_sec', if(duration IS NULL, duration_text, NULL)),
            ('release_date', if(released IS NULL, release_text, NULL)),
            ('updated_at', if(updated IS NULL, updated_text, NULL))
        ], lambda entry: entry[2] IS NOT NULL)) AS rescued
        FROM typed)
    SELECT track_id, loaded_at, duration AS duration_sec, released AS release_date,
        updated AS updated_at,
        nullif(array_to_string(map_keys(rescued), ','), '') AS rescued_columns,
        nullif(to_json(rescued)::VARCHAR, '{}') AS rescued_data
    FROM failed"""
