WITH days AS (
    SELECT city, country, record_year * 100 + record_month AS record_yyyymm, severity_level,
           d.max_temp_c + d.total_precipitation_mm + d.avg_wind_speed_kmh + d.avg_humidity_pct IS NULL AS unscored
    FROM {daily_summary} d LEFT JOIN {extreme_days} USING (city, country, record_date)
)
SELECT ['country_month', 'country', 'month', 'total'][grouping(country, record_yyyymm) + 1] AS grain,
       country, record_yyyymm, count(*) AS day_count,
       count(*) FILTER (severity_level IS NULL AND NOT unscored) AS normal_days,
       count(*) FILTER (severity_level = 'Advisory') AS advisory_days,
       count(*) FILTER (severity_level = 'Watch') AS watch_days,
       count(*) FILTER (severity_level = 'Warning') AS warning_days,
       count(*) FILTER (unscored) AS unscored_days,
       count(DISTINCT city) FILTER (severity_level IS NOT NULL) AS cities_affected
FROM days GROUP BY CUBE (country, record_yyyymm) HAVING count(*) > 0
