SELECT *, strftime(ts, '%Y%m') AS year_month
FROM typed_highway_rows
WHERE layer = '1h' AND station_uid IS NOT NULL AND ts IS NOT NULL
