WITH summed AS (
    SELECT station_uid, date_trunc('hour', ts) AS ts_hour, count(*) FILTER (quality = 'ok') AS n_ok_slots,
        sum(volume_total_5m)::BIGINT AS volume_5m
    FROM unified_5m WHERE source <> 'police' GROUP BY ALL
)
SELECT summed.*, volume_1h,
    CASE
        WHEN quality IS NULL THEN 'no_hourly'
        WHEN quality <> 'ok' OR n_ok_slots <> 12 THEN 'incomplete'
        WHEN volume_1h = volume_5m THEN 'equal'
        ELSE 'differs'
    END AS status,
    CASE WHEN status IN ('equal', 'differs') THEN volume_1h - volume_5m END AS difference
FROM summed LEFT JOIN unify_hourly USING (station_uid, ts_hour)
