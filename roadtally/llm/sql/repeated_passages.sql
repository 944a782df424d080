WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS octets FROM documents
), bytes AS (
    SELECT doc_id, len(octets) AS n, unnest(octets) AS octet, generate_subscripts(octets, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(octet, '')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 99 FOLLOWING) AS content
    FROM bytes
), repeated AS (
    SELECT doc_id, place, octet,
        place + 99 <= n AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS seen_before
    FROM windows
), covered AS (
    SELECT *, bool_or(seen_before) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed FROM repeated
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(octet, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
