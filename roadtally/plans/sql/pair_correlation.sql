SELECT *, corr >= 0.9 AS healthy
FROM (
    SELECT police_uid, mlit_uid, round(dist_m, 1) AS dist_m,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 3) END AS corr, count(*) AS n_hours
    FROM shared_pair_hours
    GROUP BY ALL)
WHERE n_hours >= 24
