SELECT station_uid, if(source = 'police', date_trunc('hour', ts), ts) AS ts_hour,
    sum(volume)::BIGINT AS volume_1h, count(volume) AS n_obs,
    CASE count(volume)
        WHEN 0 THEN 'missing'
        WHEN if(min(source) = 'police', 12, count(*)) THEN 'ok'
        ELSE 'partial'
    END AS quality,
    min(source) AS source
FROM all_counts
GROUP BY 1, 2
