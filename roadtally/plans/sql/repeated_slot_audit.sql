WITH slots AS (
    SELECT station_uid, ts, count(*) AS n, count(DISTINCT [volume]) > 1 AS conflict FROM usable_police_rows GROUP BY ALL
), audited AS (
    SELECT station_uid, date_trunc('hour', ts) AS ts_hour, sum(n)::BIGINT AS n_rows, count(*) AS n_times,
        count(*) FILTER (conflict) AS n_conflicts, sum(volume)::BIGINT AS clean_volume,
        CASE count(volume) WHEN 12 THEN 'ok' WHEN 0 THEN 'missing' ELSE 'partial' END AS clean_quality
    FROM slots JOIN upsert_police_slots USING (station_uid, ts)
    GROUP BY ALL
)
SELECT station_uid, ts_hour, n_rows, n_times, n_conflicts, volume_1h, quality, clean_volume, clean_quality
FROM audited JOIN unify_hourly USING (station_uid, ts_hour)
WHERE n_rows > n_times
