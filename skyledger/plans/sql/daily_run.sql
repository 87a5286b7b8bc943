WITH raw_weather AS (FROM raw_weather UNION ALL FROM {landed_versions}),
days AS (SELECT city, country, sum(hourly_records_count)::BIGINT AS hourly_records FROM {daily_summary} GROUP BY ALL),
alerts AS (SELECT city, country, count(*) AS alert_days FROM {extreme_days} GROUP BY ALL),
weeks AS (
    SELECT city, country, count(*) AS week_count,
           last(rolling_4w_avg_temp_c ORDER BY week_start_date) AS latest_rolling_4w_avg_temp_c
    FROM {weekly_trends} GROUP BY ALL
)
SELECT city, country, last_record_date, total_days_observed, overall_avg_temp_c, avg_daily_precipitation_mm,
       hourly_records, coalesce(alert_days, 0) AS extreme_day_count, week_count, latest_rolling_4w_avg_temp_c,
       (SELECT count(*) FROM {quality_tests} WHERE status = 'fail') AS failed_tests
FROM {city_profile}
JOIN days USING (city, country) JOIN weeks USING (city, country) LEFT JOIN alerts USING (city, country)
