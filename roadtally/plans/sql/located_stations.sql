SELECT *, lon BETWEEN -180 AND 180 AND lat BETWEEN -85 AND 85 AS on_map
FROM build_station_master
WHERE lon IS NOT NULL AND lat IS NOT NULL
