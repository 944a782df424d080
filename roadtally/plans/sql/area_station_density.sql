WITH edges AS (
    SELECT area_id, unnest(ring) AS a, unnest(ring[2:] || ring[1:1]) AS b
    FROM study_areas
    WHERE len(ring) >= 3 AND len(list_filter(ring, lambda c: c.lon IS NULL OR c.lat IS NULL)) = 0
), inside AS (
    SELECT area_id, source, station_uid
    FROM edges JOIN located_stations s
        ON (a.lat > s.lat) <> (b.lat > s.lat) AND s.lon < a.lon + (b.lon - a.lon) * (s.lat - a.lat) / (b.lat - a.lat)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT area_id, source, count(station_uid) AS n_stations,
    CASE WHEN area_km2 > 0 THEN n_stations / area_km2 END AS per_km2
FROM (SELECT *, unnest(['police', 'mlit']) AS source FROM study_areas) LEFT JOIN inside USING (area_id, source)
GROUP BY area_id, source, area_km2
