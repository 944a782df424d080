WITH active AS (SELECT region_key, year_month, list(DISTINCT station_uid) AS uids FROM usable_police_rows GROUP BY ALL),
grid AS (SELECT DISTINCT region_key, unnest((SELECT list(DISTINCT year_month) FROM active)) AS year_month FROM active),
compared AS (
    SELECT region_key, year_month, coalesce(uids, []) AS present,
        lag(present) OVER (PARTITION BY region_key ORDER BY year_month) AS earlier
    FROM grid LEFT JOIN active USING (region_key, year_month)
)
SELECT region_key, year_month, len(present) AS n_stations,
    if(earlier IS NULL, NULL, len(present) - len(list_intersect(present, earlier))) AS n_added,
    len(earlier) - len(list_intersect(present, earlier)) AS n_removed
FROM compared
