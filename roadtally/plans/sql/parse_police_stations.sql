SELECT station_uid, joho_gen_code, station_no, region_key, name, pref_code,
    if(length(name) = 1, '', right(name, 2)) AS direction_hint,
    drm_mesh, drm_link_kind, drm_link_no, drm_dist_from_end, drm_version, n_records, first_ts, last_ts
FROM station_variant_history
JOIN (SELECT DISTINCT station_uid, joho_gen_code, station_no FROM usable_police_rows) USING (station_uid)
LEFT JOIN region_config USING (region_key)
WHERE variant_rank = 1
