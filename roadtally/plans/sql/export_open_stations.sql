SELECT station_uid, source, pref_code, road_class, observer_type, lon, lat, location_source,
    lon IS NOT NULL AND lat IS NOT NULL AS in_geojson
FROM build_station_master
WHERE location_source = 'mlit_api'
