WITH whole AS (SELECT station_uid, list(volume ORDER BY step_no) AS volumes FROM station_steps GROUP BY ALL),
cut AS (
    SELECT station_uid, ts_hour, volume, volumes[greatest(0, step_no - 12) + 1:greatest(0, step_no - 12) + 24] AS series
    FROM station_steps JOIN whole USING (station_uid)
)
SELECT *, greatest(list_max(series), 1) AS scale_max FROM cut WHERE list_count(series) >= 2
