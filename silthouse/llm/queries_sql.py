"""DuckDB queries for the corpus reports that can be expressed entirely in SQL."""

_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
    WITH rules(domain, prefix, verdict) AS (
        VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
            ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
    parsed AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_ASCII}) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule,
        coalesce(verdict, if(list_has_any(
            regexp_split_to_array(host, '[.-]'),
            ['ads', 'adult', 'bets', 'casino', 'pills', 'poker', 'porn', 'spam', 'xxx']
        ), 'block', 'allow')) AS verdict
    FROM parsed LEFT JOIN rules
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest,
            min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
            payload_bytes >= 100 AND page_id > first_id AS is_revisit
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
        if(is_revisit, 'revisit', 'response') AS record_type,
        if(is_revisit, first_id, NULL) AS refers_to
    FROM payloads"""

SIMILAR_DOCUMENTS = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS terms,
            len(terms) / avg(len(terms)) OVER () AS relative_length, count(*) OVER () AS total
        FROM documents),
    postings AS (
        SELECT doc_id, term, count(*) OVER (PARTITION BY term) AS holders,
            ln(1 + (total - holders + 0.5) / (holders + 0.5))
                * count(*) * 2.2 / (count(*) + 1.2 * (0.25 + 0.75 * relative_length)) AS gain
        FROM (SELECT doc_id, relative_length, total, unnest(terms) AS term FROM texts)
        GROUP BY doc_id, term, relative_length, total),
    scores AS (
        SELECT q.doc_id AS query_id, d.doc_id, round(sum(d.gain), 6) AS score
        FROM postings q JOIN postings d USING (term) WHERE q.doc_id % 100 = 0 GROUP BY ALL)
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
        doc_id, score
    FROM scores QUALIFY rank <= 10"""

NEAR_DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), {_LOWER_ASCII}), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    sets AS (
        SELECT doc_id, list_distinct(list_transform(
            range(greatest(len(words) - 3, least(len(words), 1))),
            lambda i: array_to_string(words[i + 1 : i + 4], ' '))) AS shingles
        FROM texts),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM postings a JOIN postings b USING (shingle) WHERE a.doc_id != b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id)
    SELECT doc_id, len(shingles) AS n_shingles,
        (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
        (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
    FROM sets s"""
