SELECT grouping(pref_code, year_month, source)::INTEGER AS rollup_level, coalesce(pref_code, '*') AS pref_code,
    coalesce(year_month, '*') AS year_month, coalesce(source, '*') AS source,
    count(DISTINCT station_uid) AS n_stations, count(*) AS station_hours,
    count(*) FILTER (quality = 'partial') AS partial_hours, count(*) FILTER (quality = 'missing') AS missing_hours,
    100 * count(*) FILTER (quality <> 'ok') / count(*) AS not_ok_pct
FROM hours_by_prefecture
GROUP BY CUBE (pref_code, year_month, source)
HAVING count(*) > 0
