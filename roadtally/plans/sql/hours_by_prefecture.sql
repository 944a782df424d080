SELECT h.*, strftime(ts_hour, '%Y%m') AS year_month, coalesce(pref_code, '') AS pref_code
FROM unify_hourly h JOIN build_station_master USING (station_uid)
