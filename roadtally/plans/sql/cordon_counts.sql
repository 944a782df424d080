WITH edges AS (
    SELECT area_id, unnest(ring) AS a, unnest(ring[2:] || ring[1:1]) AS b
    FROM study_areas
    WHERE len(ring) >= 3 AND len(list_filter(ring, lambda c: c.lon IS NULL OR c.lat IS NULL)) = 0
), ends AS (
    SELECT link_id, unnest(['out', 'in']) AS direction, unnest([path[1], path[-1]]) AS p FROM usable_links
), inside AS (
    SELECT area_id, link_id, direction
    FROM edges JOIN ends
        ON (a.lat > p.lat) <> (b.lat > p.lat) AND p.lon < a.lon + (b.lon - a.lon) * (p.lat - a.lat) / (b.lat - a.lat)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
), crossing AS (
    SELECT *, count(*) OVER (PARTITION BY area_id, direction) AS n_links
    FROM (SELECT * FROM inside QUALIFY count(*) OVER (PARTITION BY area_id, link_id) = 1)
), volumes AS (
    SELECT link_id, ts_hour, min_by(volume_1h, station_uid) AS volume
    FROM match_stations_to_road_network JOIN complete_hours USING (station_uid)
    WHERE heading_match AND station_uid NOT IN (SELECT station_uid FROM zero_stations)
    GROUP BY ALL
)
SELECT area_id, direction, ts_hour, n_links, count(*) AS n_measured, sum(volume)::BIGINT AS total_volume
FROM crossing JOIN volumes USING (link_id)
GROUP BY ALL
