SELECT year_month, source, direction, vehicle_class, quality, "interval", count(*) AS n_rows,
    count(DISTINCT station_uid) AS n_stations, sum(volume)::BIGINT AS total_volume,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM all_counts
GROUP BY ALL
