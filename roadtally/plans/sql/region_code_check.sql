WITH delivered AS (
    SELECT region_key, joho_gen_code, count(*) AS n_rows, count(DISTINCT station_no) AS n_stations
    FROM usable_police_rows GROUP BY ALL
), checked AS (
    SELECT region_key, joho_gen_code, pref_code, n_rows, n_stations, coalesce((
        SELECT list(r.region_key ORDER BY r.region_key) FROM region_config r
        WHERE list_contains(r.joho_gen_codes, joho_gen_code)), []) AS listed_regions
    FROM delivered LEFT JOIN region_config USING (region_key)
)
SELECT *, CASE
    WHEN list_contains(listed_regions, region_key) THEN 'own'
    WHEN len(listed_regions) = 0 THEN 'unlisted'
    ELSE 'foreign'
END AS status
FROM checked
