SELECT region_key, kind, ts::DATE AS obs_date, count(*) AS n_rows, count(DISTINCT station_code) AS n_stations,
    count(DISTINCT time_code) AS n_hours
FROM usable_highway_rows
JOIN region_config ON lon BETWEEN mlit_bbox[1] AND mlit_bbox[3] AND lat BETWEEN mlit_bbox[2] AND mlit_bbox[4]
WHERE road_type = '3' AND ts::TIME <= TIME '23:00'
GROUP BY ALL
