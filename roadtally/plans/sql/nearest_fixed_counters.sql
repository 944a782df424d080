SELECT a_uid AS camera_uid, row_number() OVER (PARTITION BY a_uid ORDER BY dist_m, b_uid)::INTEGER AS near_rank,
    b_uid AS counter_uid, dist_m
FROM station_distances
WHERE on_map AND a_type = 'cctv' AND b_type = 'tracan'
QUALIFY near_rank <= 3
