SELECT DISTINCT drm_mesh,
    100 + try_cast(drm_mesh[3:4] AS DOUBLE) + (try_cast(drm_mesh[6] AS DOUBLE) + 0.5) / 8 AS centre_lon,
    try_cast(drm_mesh[1:2] AS DOUBLE) / 1.5 + (try_cast(drm_mesh[5] AS DOUBLE) + 0.5) / 12 AS centre_lat
FROM parse_police_stations
WHERE regexp_full_match(drm_mesh, '\d{4}[0-7]{2}')
