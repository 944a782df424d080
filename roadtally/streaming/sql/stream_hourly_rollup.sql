SELECT station_uid, ts_hour, volume_1h, n_obs, quality FROM unify_hourly WHERE source = 'police'
