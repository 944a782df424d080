SELECT *, strftime(ts, '%Y%m') AS year_month, if(volume IS NULL, 'missing', 'ok') AS quality
FROM typed_police_rows
WHERE station_uid IS NOT NULL AND ts IS NOT NULL
