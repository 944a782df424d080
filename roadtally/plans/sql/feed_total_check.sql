WITH directions AS (
    SELECT station_uid, source, unnest(['up', 'down']) AS direction, unnest([up_total, down_total]) AS stated,
        unnest([volumes[1:3], volumes[4:6]]) AS classes
    FROM usable_highway_rows
), compared AS (
    SELECT *, try_cast(round(try_cast(stated AS DOUBLE)) AS INTEGER) - list_sum(classes) AS difference
    FROM directions
    WHERE list_count(classes) = 3 AND regexp_full_match(stated, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
)
SELECT station_uid, source, direction, count(*) AS n_compared, count(*) FILTER (difference <> 0) AS n_differing,
    sum(difference)::BIGINT AS net_difference
FROM compared
WHERE difference IS NOT NULL
GROUP BY ALL
