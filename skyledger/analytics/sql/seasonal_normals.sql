SELECT city, country, record_month, count(*) AS day_count, count(DISTINCT record_year) AS year_count,
       avg(avg_temp_c) AS mean_temp_c, quantile_cont(avg_temp_c, 0.1) AS p10_temp_c,
       quantile_cont(avg_temp_c, 0.5) AS median_temp_c, quantile_cont(avg_temp_c, 0.9) AS p90_temp_c,
       avg(total_precipitation_mm) AS mean_daily_precipitation_mm,
       100 * count(*) FILTER (total_precipitation_mm > 0) / count(*) AS rainy_days_pct
FROM {daily_summary} GROUP BY ALL
