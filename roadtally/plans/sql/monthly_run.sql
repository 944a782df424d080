WITH stations AS (SELECT DISTINCT year_month, station_uid, split_part(source, '_', 1) AS source FROM all_counts),
written AS (
    SELECT year_month, 'counts' AS dataset, source, volume FROM all_counts
    UNION ALL SELECT strftime(ts_hour, '%Y%m'), 'counts_unified_1h', source, volume_1h FROM unify_hourly
    UNION ALL SELECT year_month, 'stations_all_restricted', source, NULL FROM stations
    UNION ALL SELECT year_month, 'stations_open', source, NULL FROM stations WHERE source = 'mlit'
)
SELECT year_month, dataset, source, count(*) AS n_rows, sum(volume)::BIGINT AS total_volume
FROM written
GROUP BY ALL
