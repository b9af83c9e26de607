"""DuckDB SQL equivalents of the artist graph queries."""

ARTIST_TRANSITIONS = """
    SELECT src, dst, count(*) AS weight
    FROM (
        SELECT artist_id AS dst,
            lag(artist_id) OVER (PARTITION BY user_id ORDER BY stream_timestamp, stream_id) AS src
        FROM fact_stream JOIN dim_track USING (track_id)
        WHERE user_id IS NOT NULL AND stream_timestamp IS NOT NULL AND artist_id IS NOT NULL)
    WHERE src != dst GROUP BY ALL"""

_RANK_ITERATIONS = ", ".join(
    f"""
    scores_{iteration + 1} AS MATERIALIZED (
        SELECT artist_id, sent,
            (0.15 + 0.85 * sum(if(sent = 0, score, 0)) OVER ()) / count(*) OVER ()
                + 0.85 * coalesce(received, 0) AS score
        FROM scores_{iteration} LEFT JOIN (
            SELECT dst, sum(score * weight / sent) AS received
            FROM links JOIN scores_{iteration} ON src = artist_id GROUP BY dst) ON dst = artist_id)"""
    for iteration in range(20)
)

ARTIST_NETWORK_RANK = f"""
    WITH links AS MATERIALIZED ({ARTIST_TRANSITIONS}),
    scores_0 AS MATERIALIZED (
        SELECT artist_id, sum(weight) AS sent, 1 / count(*) OVER () AS score
        FROM (SELECT src AS artist_id, weight FROM links UNION ALL SELECT dst, 0 FROM links)
        GROUP BY artist_id),
    {_RANK_ITERATIONS}
    SELECT artist_id, score FROM scores_20"""

LINKED_ARTIST_GROUPS = """
    WITH RECURSIVE credits AS (
        SELECT DISTINCT track_id, artist_id FROM bronze_track WHERE artist_id IS NOT NULL),
    links AS (
        SELECT DISTINCT a.artist_id AS src, b.artist_id AS dst
        FROM credits a JOIN credits b USING (track_id)),
    reached AS (
        SELECT artist_id, artist_id AS other FROM credits
        UNION
        SELECT dst, other FROM reached JOIN links ON src = artist_id WHERE other < dst)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT artist_id, min(other) AS group_id FROM reached GROUP BY artist_id)"""
