WITH clean AS (
    SELECT station_uid, source, list_sum(volumes) AS both_ways, unnest(['up', 'down']) AS direction,
        unnest([volumes[1:3], volumes[4:6]]) AS classes
    FROM usable_highway_rows
    WHERE list_count(volumes) = 6 AND NOT list_contains([
        up_missing, up_power, up_loop, up_ultrasonic, down_missing, down_power, down_loop, down_ultrasonic,
        up_gap_flag, down_gap_flag, camera_preset], '1')
)
SELECT station_uid, source, direction, count(*) AS n_rows, sum(classes[1])::BIGINT AS small_volume,
    sum(classes[2])::BIGINT AS large_volume, sum(classes[3])::BIGINT AS unknown_volume,
    large_volume / nullif(small_volume + large_volume, 0) AS large_share,
    (small_volume + large_volume + unknown_volume) / nullif(sum(both_ways), 0) AS direction_share
FROM clean
GROUP BY station_uid, source, direction
