WITH latest AS (
    SELECT station_uid, max(ts) AS last_ts, last(volume ORDER BY ts, published_at, volume) AS last_volume,
        max(ts) FILTER (volume > 0) AS last_traffic_ts
    FROM usable_police_rows WHERE volume IS NOT NULL GROUP BY ALL
)
SELECT *, CASE
    WHEN last_ts < max(last_ts) OVER () - INTERVAL 60 MINUTES THEN 'silent'
    WHEN last_traffic_ts IS NULL OR last_traffic_ts <= last_ts - INTERVAL 6 HOURS THEN 'zero'
    ELSE 'live'
END AS status
FROM latest
