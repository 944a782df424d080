WITH segments AS (
    SELECT link_id, unnest(path[:-2]) AS a, unnest(path[2:]) AS b FROM usable_links
), distances AS (
    SELECT station_uid, link_id, 111195 * cos(radians(lat)) AS east,
        (a.lon - lon) * east AS x, (a.lat - lat) * 111195 AS y,
        (b.lon - a.lon) * east AS dx, (b.lat - a.lat) * 111195 AS dy,
        if(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS t,
        sqrt((x + t * dx) ^ 2 + (y + t * dy) ^ 2) AS metres
    FROM located_stations, segments
), near AS (
    SELECT station_uid, link_id, east, min(metres) AS dist_m FROM distances WHERE metres <= 50 GROUP BY ALL
), graded AS (
    SELECT station_uid, link_id, dist_m,
        translate(regexp_replace(junction_name, '[ 　]', '', 'g'), '０１２３４５６７８９', '0123456789') AS junction,
        translate(regexp_replace(left(name, -2), '[ 　]', '', 'g'), '０１２３４５６７８９', '0123456789') AS stem,
        degrees(atan2((path[-1].lon - path[1].lon) * east, (path[-1].lat - path[1].lat) * 111195)) AS bearing,
        CASE direction_hint WHEN '南北' THEN 0 WHEN '西東' THEN 90 WHEN '北南' THEN 180 WHEN '東西' THEN 270 END AS hinted,
        coalesce(junction = stem AND stem <> '', false) AS name_match,
        coalesce(path[1] <> path[-1] AND abs((bearing - hinted + 900) % 360 - 180) <= 45, false) AS heading_match
    FROM near JOIN usable_links USING (link_id) JOIN located_stations USING (station_uid)
)
SELECT station_uid, link_id, dist_m, name_match, heading_match
FROM build_station_master LEFT JOIN graded USING (station_uid)
WHERE source = 'police'
QUALIFY row_number() OVER (
    PARTITION BY station_uid ORDER BY name_match DESC, heading_match DESC, round(dist_m, 2), link_id
) = 1
