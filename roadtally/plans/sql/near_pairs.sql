SELECT a_uid AS police_uid, b_uid AS mlit_uid, dist_m
FROM station_distances
WHERE a_source = 'police' AND b_source = 'mlit' AND within_degrees AND dist_m <= 150
