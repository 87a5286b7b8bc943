SELECT record_yyyymm, weather_code, count(*) AS readings, count(DISTINCT city) AS city_count,
       100 * count(*) / any_value(month_total) AS share_pct, min(recorded_at) AS first_recorded_at
FROM (SELECT *, record_year * 100 + record_month AS record_yyyymm,
             count(*) OVER (PARTITION BY record_year, record_month) AS month_total
      FROM {staged_readings})
WHERE weather_description = 'Unknown'
GROUP BY record_yyyymm, weather_code
