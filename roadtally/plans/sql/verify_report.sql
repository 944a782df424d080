WITH records AS (
    SELECT year_month, source, count(*) AS n_records,
        round(100000 * count_if(quality <> 'ok') / count(*)) / 1000 AS not_ok_pct,
        min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT station_uid) AS n_stations
    FROM all_counts GROUP BY ALL
), totals AS (
    SELECT strftime(ts_hour, '%Y%m') AS year_month, source, count(*) AS n_hours, count_if(quality = 'ok') AS n_ok,
        sum(volume_1h) FILTER (quality = 'ok') AS ok_volume
    FROM unify_hourly GROUP BY ALL
), health AS (
    SELECT year_month, source, count(*) AS n_working, count_if(peak = 0) AS n_dead
    FROM (SELECT year_month, station_uid, min(source) AS source, max(volume_1h) AS peak
        FROM complete_hours GROUP BY ALL)
    GROUP BY ALL
), thin AS (
    SELECT year_month, source, count(*) AS n_thin
    FROM (
        SELECT year_month, source FROM all_counts GROUP BY year_month, source, obs_date
        QUALIFY 2 * count(*) < median(count(*)) OVER (PARTITION BY year_month, source))
    GROUP BY ALL
)
SELECT records.*, coalesce(n_hours, 0) AS station_hours, round(10000 * n_ok / n_hours) / 100 AS ok_pct,
    round(10 * ok_volume / n_ok) / 10 AS mean_ok_volume, coalesce(n_working, 0) AS n_ok_stations,
    coalesce(n_dead, 0)::BIGINT AS n_zero_stations, round(10000 * n_dead / n_working) / 100 AS zero_pct,
    coalesce(n_thin, 0) AS n_low_days
FROM records
LEFT JOIN totals USING (year_month, source)
LEFT JOIN health USING (year_month, source)
LEFT JOIN thin USING (year_month, source)
