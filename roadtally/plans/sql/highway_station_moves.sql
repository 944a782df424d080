SELECT station_uid, r.lon, r.lat, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    2 * 6371000 * asin(sqrt(pow(sin(radians(r.lat - s.lat) / 2), 2)
        + cos(radians(s.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - s.lon) / 2), 2))) AS dist_m
FROM usable_highway_rows r JOIN ingest_mlit_stations s USING (station_uid)
WHERE dist_m > 0
GROUP BY ALL
