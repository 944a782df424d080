WITH lines AS (
    SELECT police_uid, mlit_uid, count(*) AS n_hours,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN pow(corr(x, y), 2) END AS r2
    FROM shared_pair_hours
    GROUP BY ALL
)
SELECT police_uid, mlit_uid, n_hours, slope, intercept, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse, r2
FROM lines JOIN shared_pair_hours USING (police_uid, mlit_uid)
WHERE n_hours >= 24
GROUP BY ALL
