WITH sides AS (
    SELECT joho_gen_code, drm_mesh, left(name, length(name) - 2) AS stem, direction_hint, min(station_uid) AS uid
    FROM parse_police_stations WHERE length(name) >= 3 GROUP BY ALL HAVING count(*) = 1
)
SELECT f.uid AS forward_uid, a.ts_hour, r.uid AS reverse_uid, if(f.direction_hint = '東西', 'ew', 'ns') AS axis,
    a.volume_1h + b.volume_1h AS two_way_volume, a.volume_1h / nullif(two_way_volume, 0) AS forward_share
FROM sides f
JOIN sides r USING (joho_gen_code, drm_mesh, stem)
JOIN complete_hours a ON a.station_uid = f.uid
JOIN complete_hours b ON b.station_uid = r.uid AND b.ts_hour = a.ts_hour
WHERE f.direction_hint || r.direction_hint IN ('東西西東', '南北北南')
