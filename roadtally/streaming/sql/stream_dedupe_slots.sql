SELECT DISTINCT station_uid, ts, volume, quality FROM usable_police_rows
