-- Every raw highway row of any layer. The lists run: up small, large, unknown; down small, large, unknown.
WITH layers AS (
    SELECT *, 'tracan' AS kind, '1h' AS layer FROM tracan_raw
    UNION ALL BY NAME
    SELECT *, 'cctv' AS kind, '1h' AS layer FROM cctv_raw
    UNION ALL BY NAME
    SELECT *, '5m' AS layer FROM mlit_5m_raw
), numbers AS (
    SELECT
        *,
        [up_small, up_large, up_unknown, down_small, down_large, down_unknown] AS cells,
        list_transform(cells || [lon, lat], lambda cell: CASE
            WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS parsed
    FROM layers
)
SELECT
    * EXCLUDE (lon, lat, parsed),
    'mlit:' || nullif(station_code, '') AS station_uid,
    'mlit_' || kind AS source,
    CASE WHEN regexp_full_match(time_code, '\d{8}([01]\d|2[0-3])\d\d') AND time_code >= '0001'
        THEN try_strptime(time_code, '%Y%m%d%H%M') END AS ts,
    list_transform(parsed[1:6], lambda x: try_cast(round(x) AS INTEGER)) AS volumes,
    parsed[7] AS lon,
    parsed[8] AS lat
FROM numbers
