WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_uid ORDER BY ts_hour) AS place,
        place - row_number() OVER (PARTITION BY station_uid, volume_1h = 0 ORDER BY ts_hour) AS island,
        count(*) OVER (PARTITION BY station_uid) AS n_ok
    FROM complete_hours
    WHERE source = 'police'
)
SELECT station_uid, min(ts_hour) AS first_hour, max(ts_hour) AS last_hour, count(*) AS n_hours,
    max(place) = n_ok AS ongoing, count(*) = n_ok AS whole_period
FROM numbered
WHERE volume_1h = 0
GROUP BY station_uid, island, n_ok
HAVING count(*) >= 6
