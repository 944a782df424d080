SELECT police_uid, mlit_uid, year_month, count(*) AS n_hours, avg(x) AS police_mean, avg(y) AS mlit_mean,
    sum(x) / nullif(sum(y), 0) AS ratio
FROM shared_pair_hours
GROUP BY ALL
HAVING n_hours >= 24
