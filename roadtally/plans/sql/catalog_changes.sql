WITH listed AS (
    SELECT fetched_at, split_part(link, '/', -1) AS file_name, first(link ORDER BY entry_no, link_no) AS link
    FROM catalog_links
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT file_name, unnest((SELECT list(DISTINCT fetched_at) FROM listed)) AS fetched_at FROM listed
), compared AS (
    SELECT fetched_at, file_name, lag(link) OVER (PARTITION BY file_name ORDER BY fetched_at) AS old_link,
        link AS new_link
    FROM grid LEFT JOIN listed USING (fetched_at, file_name)
)
SELECT fetched_at, file_name,
    CASE WHEN old_link IS NULL THEN 'added' WHEN new_link IS NULL THEN 'removed' ELSE 'reissued' END AS change,
    old_link, new_link
FROM compared
WHERE old_link IS DISTINCT FROM new_link
