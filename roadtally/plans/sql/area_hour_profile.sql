SELECT area_id, source, hour(ts_hour)::INTEGER AS hour_of_day, count(*) AS n_values, avg(volume_1h) AS mean_volume,
    quantile_cont(volume_1h, 0.5) AS p50, quantile_cont(volume_1h, 0.9) AS p90, quantile_cont(volume_1h, 0.99) AS p99
FROM area_readings
GROUP BY ALL
