WITH variants AS (
    SELECT station_uid, 'mlit' AS source, station_code AS station_no, nullif(pref_code, '') AS pref_code,
        nullif(road_type, '') AS road_class, kind AS observer_type, lon, lat, 'mlit_api' AS location_source,
        count(*) AS n_records
    FROM usable_highway_rows
    GROUP BY ALL
)
SELECT * FROM variants
QUALIFY row_number() OVER (
    PARTITION BY station_uid ORDER BY n_records DESC, observer_type, pref_code, road_class, lon, lat) = 1
