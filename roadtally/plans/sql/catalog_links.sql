-- The archive links of every valid snapshot; a snapshot without any has one row with a null link.
WITH snapshots AS (
    SELECT fetched_at, try_cast(catalog_json AS JSON) AS doc FROM catalog_snapshots WHERE json_type(doc) = 'ARRAY'
), entries AS (
    SELECT fetched_at, unnest(doc -> '$[*]') AS entry, generate_subscripts(doc -> '$[*]', 1) AS entry_no FROM snapshots
), links AS (
    SELECT fetched_at, entry_no, unnest(entry ->> '$.targetList[*].link') AS link,
        generate_subscripts(entry ->> '$.targetList[*].link', 1) AS link_no
    FROM entries
    WHERE (entry ->> '$.type') = 'typeB'
)
SELECT fetched_at, entry_no, link_no, link
FROM snapshots LEFT JOIN (SELECT * FROM links WHERE link <> '') USING (fetched_at)
