SELECT station_uid, min(source) AS source, count(*) AS n_ok_hours
FROM complete_hours
GROUP BY ALL
HAVING max(volume_1h) = 0
