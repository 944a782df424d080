SELECT station_uid, drm_mesh, coalesce(lon, centre_lon) AS lon, coalesce(lat, centre_lat) AS lat,
    if(s.lon IS NULL AND centre_lon IS NOT NULL, 'mesh_approx', location_source) AS location_source
FROM build_station_master s LEFT JOIN mesh_centres USING (drm_mesh)
WHERE source = 'police'
