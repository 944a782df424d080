SELECT *, display_source IN ('police', 'mlit_tracan') AND NOT always_zero AS visible
FROM (
    SELECT station_uid, if(source = 'police', 'police', 'mlit_' || observer_type) AS display_source,
        station_uid IN (SELECT station_uid FROM zero_stations) AS always_zero
    FROM located_stations)
