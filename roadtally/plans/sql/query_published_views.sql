SELECT source, pref_code, count(*) AS station_hours, count(DISTINCT station_uid) AS n_stations,
    round(10 * sum(volume_1h) / count(volume_1h)) / 10 AS mean_volume
FROM hours_by_prefecture
GROUP BY ALL
