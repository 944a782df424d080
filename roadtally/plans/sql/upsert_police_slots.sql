SELECT station_uid, ts, volume, quality, published_at,
    min(published_at) OVER (PARTITION BY station_uid, ts) AS first_published_at
FROM usable_police_rows
QUALIFY row_number() OVER (PARTITION BY station_uid, ts ORDER BY published_at DESC, volume DESC NULLS LAST) = 1
