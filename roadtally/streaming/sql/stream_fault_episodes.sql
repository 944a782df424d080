WITH directions AS (
    SELECT station_uid, ts, unnest(['up', 'down']) AS direction, unnest([
        [up_missing, up_power, up_loop, up_ultrasonic],
        [down_missing, down_power, down_loop, down_ultrasonic]]) AS flags
    FROM usable_highway_rows
), faulty AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY station_uid, direction ORDER BY ts) > INTERVAL 60 MINUTES AS is_start
    FROM directions WHERE list_contains(flags, '1')
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY station_uid, direction ORDER BY ts) AS episode FROM faulty
)
SELECT station_uid, direction, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS n_hours,
    bool_or(list_contains(flags[1:1], '1')) AS had_missing, bool_or(list_contains(flags[2:2], '1')) AS had_power,
    bool_or(list_contains(flags[3:4], '1')) AS had_sensor
FROM numbered
GROUP BY station_uid, direction, episode
