WITH periods AS (
    SELECT 'daily_summary' AS model, city, record_date AS period_start, avg_temp_c FROM {daily_summary}
    UNION ALL SELECT 'weekly_trends', city, week_start_date, avg_temp_c FROM {weekly_trends}
    UNION ALL SELECT 'city_profile', city, first_record_date, overall_avg_temp_c FROM {city_profile}
)
SELECT model, 'not_null' AS test, city, period_start, count(*) AS failing_rows
FROM periods WHERE avg_temp_c IS NULL GROUP BY ALL
UNION ALL
SELECT model, 'unique', city, period_start, count(*)
FROM periods WHERE model <> 'city_profile' GROUP BY ALL HAVING count(*) > 1
