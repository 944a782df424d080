WITH stations AS (
    SELECT joho_gen_code, count(*) AS n, count(lon) AS matched
    FROM parse_police_stations JOIN build_station_master USING (station_uid) GROUP BY ALL
), strays AS (
    SELECT joho_gen_code, count(*) AS n_strays
    FROM orphan_coordinates JOIN typed_coordinate_rows USING (file_path, line_no) GROUP BY ALL
)
SELECT joho_gen_code, coalesce(n, 0) AS n_stations, coalesce(matched, 0) AS n_matched,
    coalesce(100 * matched / n, 0) AS match_pct, coalesce(n_strays, 0) AS n_orphan_rows
FROM stations FULL JOIN strays USING (joho_gen_code)
