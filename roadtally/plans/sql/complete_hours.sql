SELECT *, strftime(ts_hour, '%Y%m') AS year_month FROM unify_hourly WHERE quality = 'ok'
