WITH scaled AS (
    SELECT *, (
        SELECT coalesce(trunc(nullif(round(quantile_cont(volume_1h, 0.99), 2), 0)), 1000)::BIGINT FROM complete_hours
    ) AS scale_max
    FROM station_steps JOIN visible_stations USING (station_uid)
)
SELECT ts_hour, display_source,
    if(volume IS NULL, -1,
        len(list_filter([6, 14, 26, 42, 62, 100], lambda s: 100 * volume >= s * scale_max)))::INTEGER AS band,
    count(*) AS n_stations, scale_max
FROM scaled
GROUP BY ALL
