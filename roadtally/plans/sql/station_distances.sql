-- Every located station against every other, by brute force.
SELECT a.station_uid AS a_uid, b.station_uid AS b_uid, a.source AS a_source, b.source AS b_source,
    a.observer_type AS a_type, b.observer_type AS b_type, a.on_map AND b.on_map AS on_map,
    abs(a.lat - b.lat) < 0.002::DOUBLE AND abs(a.lon - b.lon) < 0.003::DOUBLE AS within_degrees,
    2 * 6371000 * asin(sqrt(least(1, greatest(0, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS dist_m
FROM located_stations a
JOIN located_stations b ON a.station_uid <> b.station_uid
