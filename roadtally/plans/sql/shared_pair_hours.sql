SELECT police_uid, mlit_uid, dist_m, p.ts_hour, p.year_month, p.volume_1h AS x, m.volume_1h AS y
FROM near_pairs
JOIN complete_hours p ON p.station_uid = police_uid
JOIN complete_hours m ON m.station_uid = mlit_uid AND m.ts_hour = p.ts_hour
