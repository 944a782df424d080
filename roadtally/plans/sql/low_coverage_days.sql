SELECT source, obs_date, count(*) AS n_records, median(count(*)) OVER (PARTITION BY source) AS median_records
FROM all_counts
GROUP BY source, obs_date
QUALIFY 2 * n_records < median_records
