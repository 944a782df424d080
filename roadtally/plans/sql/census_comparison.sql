WITH nearest AS (
    SELECT section_id, station_uid, mean_volume_24h,
        2 * 6371000 * asin(sqrt(pow(sin(radians(s.lat - c.lat) / 2), 2)
            + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - c.lon) / 2), 2))) AS dist_m
    FROM located_stations s
    JOIN weekday_daily_mean USING (station_uid)
    JOIN census_sections c ON abs(s.lat - c.lat) < 0.002::DOUBLE AND abs(s.lon - c.lon) < 0.003::DOUBLE
    WHERE dist_m <= 150
    QUALIFY row_number() OVER (PARTITION BY section_id ORDER BY dist_m, station_uid) = 1
)
SELECT section_id, station_uid, dist_m, mean_volume_24h, weekday_volume_24h AS census_volume,
    CASE WHEN census_volume > 0 THEN mean_volume_24h / census_volume END AS ratio,
    ratio > 0.1 AND ratio < 10 AS same_order
FROM census_sections LEFT JOIN nearest USING (section_id)
