WITH issues AS (
    SELECT region_key, year_month, published_at, (published_at::DATE - last_day(ts))::INTEGER AS delay_days,
        count(*) AS n_rows
    FROM usable_police_rows GROUP BY ALL
)
SELECT *, 100 * sum(n_rows) OVER (unit ORDER BY published_at) / sum(n_rows) OVER unit AS complete_pct
FROM issues
WINDOW unit AS (PARTITION BY region_key, year_month)
