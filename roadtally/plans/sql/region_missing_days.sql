WITH daily AS (SELECT region_key, ts::DATE AS obs_date, count(*) AS n FROM usable_police_rows GROUP BY ALL),
grid AS (
    SELECT *,
        unnest((SELECT generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY) FROM daily))::DATE AS obs_date
    FROM (SELECT region_key, median(n) AS median_records FROM daily GROUP BY ALL)
)
SELECT region_key, obs_date, coalesce(n, 0) AS n_records, median_records, if(n IS NULL, 'absent', 'low') AS status
FROM grid LEFT JOIN daily USING (region_key, obs_date)
WHERE 2 * n_records < median_records
