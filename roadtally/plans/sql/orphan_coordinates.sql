SELECT file_path, line_no, station_uid, usable
FROM typed_coordinate_rows ANTI JOIN usable_police_rows USING (station_uid)
