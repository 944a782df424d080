WITH RECURSIVE neighbours AS MATERIALIZED (SELECT a_uid, b_uid FROM station_distances WHERE on_map AND dist_m <= 150),
reach AS (
    SELECT station_uid, station_uid AS member FROM located_stations WHERE on_map
    UNION
    SELECT station_uid, b_uid FROM reach JOIN neighbours ON a_uid = member
)
SELECT station_uid, min(member) AS cluster_uid, count(*) AS cluster_size, count(*) FILTER (member ^@ 'mlit:') AS n_mlit
FROM reach
GROUP BY ALL
