SELECT source, obs_date, year_month, count(*) AS n_rows, count(*) FILTER (quality <> 'ok') AS n_not_ok,
    count(DISTINCT station_uid) AS n_stations, sum(volume)::BIGINT AS total_volume
FROM all_counts
GROUP BY ALL
