SELECT station_uid, ts, volume::BIGINT AS volume_total_5m, quality, 'police' AS source FROM upsert_police_slots
UNION ALL
SELECT station_uid, ts, list_sum(volumes)::BIGINT,
    CASE list_count(volumes) WHEN 6 THEN 'ok' WHEN 0 THEN 'missing' ELSE 'partial' END, source
FROM typed_highway_rows
WHERE layer = '5m' AND station_uid IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_uid, ts ORDER BY fetched_at DESC, list_count(volumes) DESC, list_sum(volumes) DESC, kind) = 1
