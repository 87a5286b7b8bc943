SELECT city, country, record_date, dayofyear(record_date)::INT AS day_of_year, avg_temp_c, avg_humidity_pct,
       total_precipitation_mm, avg_wind_speed_kmh, heat_index_approx, dominant_weather,
       any_value(avg_temp_c) OVER (days RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS temp_lag_1d_c,
       any_value(avg_temp_c) OVER (days RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING) AS temp_lag_7d_c,
       avg(avg_temp_c) OVER (days RANGE 6 PRECEDING) AS temp_mean_7d_c,
       avg(avg_temp_c) OVER (days RANGE 29 PRECEDING) AS temp_mean_30d_c,
       round(sum(total_precipitation_mm) OVER (days RANGE 6 PRECEDING), 3) AS rain_sum_7d_mm,
       (record_date - max(record_date) FILTER (total_precipitation_mm > 0) OVER days)::INT AS days_since_rain
FROM {daily_summary}
WINDOW days AS (PARTITION BY city, country ORDER BY record_date)
