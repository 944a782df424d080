-- Every located station at every step, with its volume there or null.
SELECT station_uid, ts_hour, step_no, volume_1h AS volume
FROM (SELECT station_uid, unnest((SELECT list(ts_hour) FROM map_steps)) AS ts_hour FROM located_stations)
JOIN map_steps USING (ts_hour)
LEFT JOIN complete_hours USING (station_uid, ts_hour)
