SELECT station_uid, date_trunc('hour', ts) AS ts_hour, (5 * count(volume))::INTEGER AS observed_minutes,
    sum(volume)::BIGINT AS observed_volume,
    CASE WHEN count(volume) = 12 THEN 0 WHEN count(volume) >= 9 THEN 1 ELSE 2 END AS gap_flag,
    CASE WHEN count(volume) >= 9 THEN observed_volume * 60 / observed_minutes END AS expanded_volume
FROM upsert_police_slots
WHERE minute(ts) % 5 = 0
GROUP BY 1, 2
