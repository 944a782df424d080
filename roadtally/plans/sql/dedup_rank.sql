WITH partners AS (
    SELECT police_uid AS station_uid, first(mlit_uid ORDER BY dist_m, mlit_uid) AS partner FROM near_pairs GROUP BY ALL
)
SELECT station_uid, coalesce(partner, station_uid) AS section_uid,
    count(*) OVER (PARTITION BY section_uid) AS section_size,
    row_number() OVER (
        PARTITION BY section_uid
        ORDER BY list_position(['tracan', 'police', 'cctv'], coalesce(observer_type, source)), station_uid
    )::INTEGER AS dedup_rank
FROM build_station_master LEFT JOIN partners USING (station_uid)
