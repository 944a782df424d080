WITH RECURSIVE sightings AS (
    SELECT DISTINCT station_uid, joho_gen_code, drm_version, drm_mesh, drm_link_kind, drm_link_no, drm_dist_from_end
    FROM usable_police_rows
), links AS MATERIALIZED (
    SELECT a.station_uid AS a_uid, b.station_uid AS b_uid
    FROM sightings a
    JOIN sightings b USING (joho_gen_code, drm_version, drm_mesh, drm_link_kind, drm_link_no, drm_dist_from_end)
), periods AS (SELECT station_uid, min(ts) AS first_ts, max(ts) AS last_ts FROM usable_police_rows GROUP BY ALL),
reach AS (
    SELECT station_uid, station_uid AS member FROM periods
    UNION
    SELECT station_uid, b_uid FROM reach JOIN links ON a_uid = member
), chains AS (
    SELECT reach.station_uid, first(member ORDER BY first_ts, member) AS chain_uid, count(*) AS chain_size
    FROM reach JOIN periods ON periods.station_uid = member
    GROUP BY ALL
)
SELECT station_uid, chain_uid,
    row_number() OVER (PARTITION BY chain_uid ORDER BY first_ts, station_uid)::INTEGER AS chain_seq,
    chain_size, first_ts, last_ts
FROM chains JOIN periods USING (station_uid)
