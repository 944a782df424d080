WITH latest AS (
    SELECT * FROM usable_police_rows WHERE volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_uid, ts ORDER BY published_at DESC, volume DESC) = 1
)
SELECT strftime(ts, '%Y%m%d%H%M') AS step, strftime(ts, '%Y%m%d') AS ymd, count(*) AS n_stations,
    list({station_uid: station_uid, volume: volume::BIGINT} ORDER BY station_uid) AS frame
FROM latest
GROUP BY ts
