SELECT ts_hour, station_uid, if(volume IS NULL, 'clear', 'set') AS op, volume
FROM station_steps
QUALIFY volume IS NOT NULL OR lag(volume) OVER (PARTITION BY station_uid ORDER BY step_no) IS NOT NULL
