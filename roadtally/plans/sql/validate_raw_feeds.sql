WITH feeds AS (
    SELECT 'police_raw' AS feed, station_uid, ts, 5 AS grid, [volume_text] AS cells, [volume] AS volumes
    FROM typed_police_rows
    UNION ALL
    SELECT kind || '_raw', station_uid, ts, 60, cells, volumes FROM typed_highway_rows WHERE layer = '1h'
), classified AS (
    SELECT feed, CASE
        WHEN station_uid IS NULL THEN 'no_station'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN minute(ts) % grid <> 0 THEN 'off_grid'
        WHEN len(list_filter(cells, lambda cell: cell <> '')) > list_count(volumes) THEN 'bad_volume'
        WHEN list_min(volumes) < 0 THEN 'negative_volume'
        WHEN list_count(volumes) < len(volumes) THEN 'blank_volume'
        ELSE 'clean'
    END AS verdict
    FROM feeds
)
SELECT feed, verdict, count(*) AS n_rows, verdict IN ('no_station', 'bad_time') AS quarantined
FROM classified
GROUP BY ALL
