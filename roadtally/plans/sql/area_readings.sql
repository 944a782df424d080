-- The complete hours of the stations inside the box of each study area.
SELECT area_id, h.*, name, direction_hint, lon, lat
FROM study_areas
JOIN located_stations ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
JOIN complete_hours h USING (station_uid)
