WITH bought AS (
    SELECT station_uid, lon, lat FROM typed_coordinate_rows WHERE usable
    QUALIFY row_number() OVER (PARTITION BY station_uid ORDER BY file_path DESC, line_no DESC) = 1
), stations AS (
    SELECT *, 'police' AS source, if(lon IS NULL, 'none', 'tmt_csv') AS location_source
    FROM parse_police_stations LEFT JOIN bought USING (station_uid)
    UNION ALL BY NAME
    SELECT * FROM ingest_mlit_stations
)
SELECT station_uid, source, name, pref_code, direction_hint, road_class, observer_type, drm_mesh, drm_link_kind,
    drm_link_no, drm_dist_from_end, drm_version, lon, lat, location_source
FROM stations
