WITH cleaned AS (
    SELECT file_path, line_no, list_transform(
        [joho_gen_code, station_no, lon, lat],
        lambda cell: regexp_replace(coalesce(cell, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS cells
    FROM coord_rows
), numbers AS (
    SELECT *, list_transform(cells[3:4], lambda cell: CASE
        WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS parsed
    FROM cleaned
)
SELECT file_path, line_no, cells[1] AS joho_gen_code, 'police:' || cells[1] || ':' || cells[2] AS station_uid,
    parsed[1] AS lon, parsed[2] AS lat, list_count(parsed) = 2 AS usable
FROM numbers
