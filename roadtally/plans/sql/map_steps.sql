SELECT ts_hour, row_number() OVER (ORDER BY ts_hour) - 1 AS step_no FROM complete_hours GROUP BY ts_hour
