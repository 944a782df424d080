WITH long AS (
    SELECT *,
        unnest(['up', 'up', 'up', 'down', 'down', 'down']) AS direction,
        unnest(['small', 'large', 'unknown', 'small', 'large', 'unknown']) AS vehicle_class,
        unnest(volumes) AS volume
    FROM usable_highway_rows
)
SELECT station_uid, ts, '1h' AS "interval", direction, vehicle_class, volume,
    CASE
        WHEN volume IS NULL OR if(direction = 'up', up_missing, down_missing) = '1' THEN 'missing'
        WHEN if(direction = 'up', up_power, down_power) = '1' THEN 'power_outage'
        WHEN if(direction = 'up', up_loop, down_loop) = '1' THEN 'sensor_ng'
        WHEN if(direction = 'up', up_ultrasonic, down_ultrasonic) = '1' THEN 'sensor_ng'
        WHEN if(direction = 'up', up_gap_flag, down_gap_flag) = '1' THEN 'partial_5m'
        WHEN camera_preset = '1' THEN 'camera_ng'
        ELSE 'ok'
    END AS quality,
    source, fetched_at
FROM long
