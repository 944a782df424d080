SELECT station_uid, ts_hour, volume_1h, median(volume_1h) OVER alike AS median_volume,
    mad(volume_1h::DOUBLE) OVER alike AS mad, if(volume_1h > median_volume, 'high', 'low') AS kind
FROM complete_hours
WINDOW alike AS (PARTITION BY station_uid, hour(ts_hour), isodow(ts_hour) <= 5)
QUALIFY count(*) OVER alike >= 4 AND abs(volume_1h - median_volume) > greatest(5 * mad, 20)
