SELECT police_uid, mlit_uid, ts_hour, x AS police_volume, y AS mlit_volume FROM shared_pair_hours
