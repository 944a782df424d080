SELECT *, strftime(ts, '%Y%m') AS year_month, ts::DATE AS obs_date
FROM (SELECT * FROM parse_police_counts UNION ALL SELECT * FROM ingest_mlit_counts)
