SELECT area_id, station_uid, ts_hour, volume_1h, name, direction_hint, lon, lat
FROM area_readings ANTI JOIN zero_stations USING (station_uid)
WHERE source = 'police'
