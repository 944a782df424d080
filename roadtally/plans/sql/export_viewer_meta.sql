WITH stations AS (
    SELECT strftime(ts_hour, '%Y%m') AS year_month, min(strftime(ts_hour, '%Y年%-m月')) AS label,
        count(DISTINCT station_uid) FILTER (source = 'police') AS police_stations,
        count(DISTINCT station_uid) FILTER (source <> 'police') AS mlit_stations,
        count(DISTINCT station_uid) FILTER (source = 'mlit_tracan') AS tracan_stations,
        count(DISTINCT station_uid) FILTER (source = 'mlit_cctv') AS cctv_stations
    FROM unify_hourly GROUP BY 1
), by_hour AS (
    SELECT year_month, list_sort(list(DISTINCT strftime(ts_hour, '%Y%m%d%H%M'))) AS steps,
        round(quantile_cont(volume_1h, 0.99), 2) AS top_1h
    FROM complete_hours GROUP BY 1
), by_slot AS (
    SELECT year_month, list_sort(list(DISTINCT strftime(ts, '%Y%m%d'))) AS dates,
        round(quantile_cont(volume, 0.99), 2) AS top_5m
    FROM usable_police_rows WHERE volume IS NOT NULL GROUP BY 1
), dead AS (
    SELECT year_month, list(station_uid ORDER BY station_uid) AS uids
    FROM (SELECT year_month, station_uid FROM complete_hours GROUP BY ALL HAVING max(volume_1h) = 0) GROUP BY 1
)
SELECT year_month AS target_month, label AS target_month_label, coalesce(steps, []) AS hours,
    coalesce(dates, []) AS days_5m, coalesce(uids, []) AS zero_stations,
    police_stations, mlit_stations, tracan_stations, cctv_stations,
    coalesce(trunc(nullif(top_1h, 0)), 1000)::BIGINT AS scale_max_1h,
    coalesce(trunc(nullif(top_5m, 0)), 100)::BIGINT AS scale_max_5m
FROM stations
LEFT JOIN by_hour USING (year_month) LEFT JOIN by_slot USING (year_month) LEFT JOIN dead USING (year_month)
