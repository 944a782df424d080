WITH readings AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, ts_hour, section_uid ORDER BY r.dedup_rank) = 1 AS kept
    FROM area_readings ANTI JOIN zero_stations USING (station_uid) JOIN dedup_rank r USING (station_uid)
)
SELECT area_id, ts_hour, count(*) FILTER (kept) AS n_sections, count(*) FILTER (NOT kept) AS n_suppressed,
    (sum(volume_1h) FILTER (kept))::BIGINT AS total_volume
FROM readings
GROUP BY ALL
