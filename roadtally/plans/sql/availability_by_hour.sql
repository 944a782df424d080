WITH flags AS (
    SELECT station_uid, ts AS ts_hour, bool_or(quality <> 'ok') AS flagged FROM ingest_mlit_counts GROUP BY ALL
)
SELECT source, hour(ts_hour)::INTEGER AS hour_of_day, count(*) AS station_hours,
    count(*) FILTER (quality = 'ok') AS ok_hours, count(*) FILTER (quality = 'partial') AS partial_hours,
    count(*) FILTER (quality = 'missing') AS missing_hours, 100 * ok_hours / station_hours AS ok_pct,
    count(*) FILTER (quality = 'ok' AND flagged) AS flagged_ok_hours
FROM unify_hourly LEFT JOIN flags USING (station_uid, ts_hour)
GROUP BY 1, 2
