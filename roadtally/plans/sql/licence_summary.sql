SELECT source, location_source, if(location_source = 'mlit_api', 'open', 'restricted') AS licence,
    count(*) AS n_stations, count(lon + lat) AS n_located
FROM build_station_master
GROUP BY ALL
