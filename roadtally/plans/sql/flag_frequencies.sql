WITH states AS (
    SELECT * FROM usable_highway_rows UNPIVOT INCLUDE NULLS (state FOR flag IN (
        up_missing, up_power, up_loop, up_ultrasonic, down_missing, down_power, down_loop, down_ultrasonic,
        up_gap_flag, down_gap_flag, camera_preset))
)
SELECT source, year_month, flag, count(*) AS n_rows, count(*) FILTER (state = '1') AS n_raised,
    count(*) FILTER (state IS NULL OR state = '') AS n_absent, count(*) FILTER (state NOT IN ('', '0', '1')) AS n_other,
    count(DISTINCT station_uid) FILTER (state = '1') AS n_stations_raised
FROM states
WHERE (kind = 'cctv') = (flag IN ('up_gap_flag', 'down_gap_flag', 'camera_preset'))
GROUP BY ALL
