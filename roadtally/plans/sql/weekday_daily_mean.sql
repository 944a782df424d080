WITH days AS (
    SELECT station_uid, ts_hour::DATE, sum(volume_1h)::BIGINT AS volume
    FROM complete_hours WHERE isodow(ts_hour) <= 5 GROUP BY ALL HAVING count(*) = 24
)
SELECT station_uid, count(*) AS n_days, avg(volume) AS mean_volume_24h, min(volume) AS min_volume_24h,
    max(volume) AS max_volume_24h
FROM days
GROUP BY ALL
