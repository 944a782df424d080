WITH shifted AS (
    SELECT police_uid, mlit_uid, lag_hours, count(*) AS n_hours,
        CASE WHEN min(p.volume_1h) < max(p.volume_1h) AND min(m.volume_1h) < max(m.volume_1h)
            THEN corr(p.volume_1h, m.volume_1h) END AS corr
    FROM (SELECT *, unnest([-2, -1, 0, 1, 2]) AS lag_hours FROM near_pairs)
    JOIN complete_hours p ON p.station_uid = police_uid
    JOIN complete_hours m ON m.station_uid = mlit_uid AND m.ts_hour = p.ts_hour + to_hours(lag_hours)
    GROUP BY ALL
    HAVING n_hours >= 24
)
SELECT *, corr IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY police_uid, mlit_uid ORDER BY round(corr, 6) DESC NULLS LAST, abs(lag_hours), lag_hours) AS is_best
FROM shifted
