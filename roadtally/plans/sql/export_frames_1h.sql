SELECT strftime(ts_hour, '%Y%m%d%H%M') AS step,
    strftime(ts_hour, '%m-%d(') || substr('日月火水木金土', dayofweek(ts_hour) + 1, 1)
        || strftime(ts_hour, ') %H:%M') AS step_label,
    count(*) AS n_stations, list({station_uid: station_uid, volume: volume_1h} ORDER BY station_uid) AS frame
FROM complete_hours
GROUP BY ts_hour
