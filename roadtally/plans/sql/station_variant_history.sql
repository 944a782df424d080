SELECT station_uid,
    row_number() OVER (
        PARTITION BY station_uid
        ORDER BY drm_version DESC NULLS LAST, count(*) DESC, nullif(region_key, ''), name, drm_mesh,
            drm_link_kind, drm_link_no, drm_dist_from_end)::INTEGER AS variant_rank,
    nullif(region_key, '') AS region_key, name, drm_mesh, drm_link_kind, drm_link_no, drm_dist_from_end, drm_version,
    count(*) AS n_records, min(ts) AS first_ts, max(ts) AS last_ts
FROM usable_police_rows
GROUP BY station_uid, region_key, name, drm_mesh, drm_link_kind, drm_link_no, drm_dist_from_end, drm_version
