SELECT station_uid, count(DISTINCT ts) AS n_hours,
    count(DISTINCT ts) FILTER (up_loop = '1' OR down_loop = '1') AS loop_hours,
    count(DISTINCT ts) FILTER (up_ultrasonic = '1' OR down_ultrasonic = '1') AS ultrasonic_hours,
    ['unknown', 'loop', 'ultrasonic', 'mixed'][1 + sign(loop_hours) + 2 * sign(ultrasonic_hours)] AS detector_type
FROM usable_highway_rows
WHERE kind = 'tracan'
GROUP BY station_uid
