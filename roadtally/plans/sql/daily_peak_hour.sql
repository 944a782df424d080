WITH windows AS (
    SELECT station_uid, ts::DATE AS obs_date, ts AS peak_start, (sum(volume) OVER ahead)::BIGINT AS peak_volume,
        max(volume) OVER ahead AS max_slot_volume
    FROM upsert_police_slots
    WHERE volume IS NOT NULL AND minute(ts) % 5 = 0
    WINDOW ahead AS (
        PARTITION BY station_uid, ts::DATE ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 55 MINUTES FOLLOWING)
    QUALIFY count(*) OVER ahead = 12
)
SELECT *, CASE WHEN max_slot_volume > 0 THEN peak_volume / (12 * max_slot_volume::BIGINT) END AS peak_factor
FROM windows
QUALIFY row_number() OVER (PARTITION BY station_uid, obs_date ORDER BY peak_volume DESC, peak_start) = 1
