WITH wanted AS (
    SELECT region_key, roman, unnest(['202510', '202511', '202512', '202601', '202602', '202603']) AS year_month
    FROM region_config
), resolved AS (
    SELECT region_key, year_month,
        'https://opendata.example.invalid' || (
            SELECT link FROM catalog_links
            WHERE fetched_at = (SELECT max(fetched_at) FROM catalog_links)
                AND ends_with(link, '/typeB_' || roman || '_' || year_month[1:4] || '_' || year_month[5:6] || '.zip')
            ORDER BY entry_no, link_no LIMIT 1) AS url,
        EXISTS (
            SELECT 1 FROM police_archives a
            WHERE a.region_key = w.region_key AND a.year_month = w.year_month AND octet_length(zip_bytes) > 0) AS held
    FROM wanted w
)
SELECT region_key, year_month, url,
    CASE WHEN held THEN 'held' WHEN url IS NOT NULL THEN 'fetch' ELSE 'not_listed' END AS status
FROM resolved
