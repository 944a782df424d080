WITH nearest AS (
    SELECT a_uid AS station_uid, min(dist_m) AS dist_m FROM station_distances
    WHERE on_map AND a_source <> b_source GROUP BY ALL
)
SELECT source, radius_m, count(*) AS n_stations, count(*) FILTER (dist_m <= radius_m) AS n_near,
    100 * n_near / n_stations AS near_pct
FROM (SELECT *, unnest([150, 500]) AS radius_m FROM located_stations WHERE on_map)
LEFT JOIN nearest USING (station_uid)
GROUP BY source, radius_m
