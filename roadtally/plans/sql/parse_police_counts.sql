SELECT station_uid, ts, '5m' AS "interval", 'section' AS direction, 'all' AS vehicle_class, volume, quality,
    'police' AS source
FROM usable_police_rows
