WITH checked AS (
    SELECT station_uid, region_key,
        lon BETWEEN mlit_bbox[1] AND mlit_bbox[3] AND lat BETWEEN mlit_bbox[2] AND mlit_bbox[4] AS in_region_box,
        2 * 6371000 * asin(sqrt(pow(sin(radians(centre_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(centre_lat))
                * pow(sin(radians(centre_lon - lon) / 2), 2))) AS mesh_dist_m,
        abs(lat - centre_lat) <= 1 / 24 AND abs(lon - centre_lon) <= 1 / 16 AS in_mesh
    FROM located_stations
    JOIN (SELECT station_uid, region_key FROM parse_police_stations) USING (station_uid)
    LEFT JOIN region_config USING (region_key)
    LEFT JOIN mesh_centres USING (drm_mesh)
)
SELECT *, in_region_box IS FALSE OR in_mesh IS FALSE AS suspect FROM checked
