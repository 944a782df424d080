WITH days AS (
    SELECT region_key, mlit_bbox, unnest(range(DATE '2025-12-01', DATE '2026-02-01', INTERVAL 1 DAY))::DATE AS obs_date
    FROM region_config
), requests AS (SELECT *, unnest(['tracan', 'cctv']) AS kind FROM days)
SELECT region_key, kind, obs_date, strftime(obs_date, '%Y%m%d0000') AS time_from,
    strftime(obs_date, '%Y%m%d2300') AS time_to, '3' AS road_type, mlit_bbox AS bbox,
    count(payload) AS n_responses, if(count(payload) > 0, 'skip', 'fetch') AS status
FROM requests LEFT JOIN api_payloads USING (region_key, kind, obs_date)
GROUP BY ALL
