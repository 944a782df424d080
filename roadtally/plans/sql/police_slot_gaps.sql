WITH slots AS (SELECT DISTINCT station_uid, time_bucket(INTERVAL 5 MINUTES, ts) AS slot FROM usable_police_rows)
SELECT station_uid, lag(slot) OVER (PARTITION BY station_uid ORDER BY slot) + INTERVAL 5 MINUTES AS gap_start,
    slot AS gap_end, date_diff('minute', gap_start, slot) // 5 AS n_slots
FROM slots
QUALIFY n_slots > 0
