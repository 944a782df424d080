WITH frozen AS (
    SELECT station_uid, date_trunc('hour', ts) AS ts_hour, min(volume) AS reading
    FROM upsert_police_slots WHERE minute(ts) % 5 = 0
    GROUP BY ALL HAVING count(volume) = 12 AND reading = max(volume) AND reading <> 0
), numbered AS (
    SELECT *, ts_hour - to_hours(row_number() OVER (PARTITION BY station_uid, reading ORDER BY ts_hour)) AS island
    FROM frozen
)
SELECT station_uid, min(ts_hour) AS first_hour, max(ts_hour) AS last_hour, count(*) AS n_hours, reading AS volume
FROM numbered
GROUP BY station_uid, reading, island
HAVING count(*) >= 2
