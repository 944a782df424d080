WITH days AS (
    SELECT pref_code, year_month, ts_hour::DATE,
        bool_or(source = 'police') AS police, bool_or(source <> 'police') AS mlit
    FROM hours_by_prefecture GROUP BY ALL
)
SELECT pref_code, year_month, count(*) FILTER (police) AS police_days, count(*) FILTER (mlit) AS mlit_days,
    count(*) FILTER (police AND mlit) AS shared_days, bool_or(police) AND bool_or(mlit) AS complete
FROM days
GROUP BY ALL
