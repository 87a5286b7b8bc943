WITH judged AS (
    SELECT city, country, record_date, side, COLUMNS('^is_'),
           is_heatwave::INT + is_cold_snap::INT + is_heavy_rain::INT + is_extreme_rain::INT
               + is_high_wind::INT + is_storm_day::INT + is_high_humidity::INT > 0 AS any_alert
    FROM (
        SELECT *, 'current' AS side FROM {flagged_days}
        UNION ALL
        SELECT *, 'first' FROM (WITH raw_weather AS (FROM {audit_versions}) FROM {flagged_days})
    )
),
pairs AS (
    SELECT country, flag, bool_or(is_set) FILTER (side = 'first') AS was_set,
           bool_or(is_set) FILTER (side = 'current') AS is_set_now
    FROM judged UNPIVOT INCLUDE NULLS (is_set FOR flag IN (COLUMNS('^is_|any_alert')))
    GROUP BY city, country, record_date, flag
    HAVING count(*) = 2
)
SELECT country, flag,
       count(*) FILTER (was_set AND is_set_now) AS hits,
       count(*) FILTER (was_set AND NOT is_set_now) AS false_alarms,
       count(*) FILTER (NOT was_set AND is_set_now) AS misses,
       count(*) FILTER (NOT was_set AND NOT is_set_now) AS correct_negatives,
       count(*) FILTER (was_set IS NULL OR is_set_now IS NULL) AS undecided,
       hits / nullif(hits + misses, 0) AS detection_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM pairs
GROUP BY country, flag
