-- Every raw police row with its station, time and volume read; each is null where it is unreadable.
SELECT
    'police:' || nullif(joho_gen_code, '') || ':' || nullif(station_no, '') AS station_uid,
    CASE WHEN regexp_full_match(obs_time, '\d{4}/\d\d?/\d\d? ([01]?\d|2[0-3]):\d\d?') AND obs_time >= '0001'
        THEN try_strptime(obs_time, '%Y/%m/%d %H:%M') END AS ts,
    CASE WHEN regexp_full_match(volume, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(round(try_cast(volume AS DOUBLE)) AS INTEGER) END AS volume,
    police_raw.volume AS volume_text,
    joho_gen_code,
    station_no,
    region_key,
    published_at,
    nullif(station_name, '') AS name,
    nullif(drm_mesh, '') AS drm_mesh,
    nullif(drm_link_kind, '') AS drm_link_kind,
    nullif(drm_link_no, '') AS drm_link_no,
    nullif(drm_dist_from_end, '') AS drm_dist_from_end,
    nullif(drm_version, '') AS drm_version
FROM police_raw
