WITH days AS (
    SELECT *, round(avg_temp_c * 100) AS t, round(avg_humidity_pct * 100) AS h,
           round(total_precipitation_mm * 1000) AS p, round(avg_wind_speed_kmh * 100) AS w,
           round(heat_index_approx * 100) AS feel,
           count(*) OVER (PARTITION BY city, country, dominant_weather) AS votes
    FROM {daily_summary}
)
SELECT city, country, min(record_date) AS first_record_date, max(record_date) AS last_record_date,
       count(*) AS total_days_observed,
       round_even(sum(t) / count(t), 0) / 100 + 0 AS overall_avg_temp_c,
       min(min_temp_c) AS all_time_min_temp_c, max(max_temp_c) AS all_time_max_temp_c,
       round(all_time_max_temp_c - all_time_min_temp_c, 2) AS temp_range_c,
       round_even(sum(h) / count(h), 0) / 100 + 0 AS overall_avg_humidity_pct,
       round_even(sum(p) / count(p), 0) / 1000 + 0 AS avg_daily_precipitation_mm,
       max(p) / 1000 AS wettest_day_precipitation_mm,
       count(*) FILTER (p > 0) AS rainy_days_count,
       round_even(1000 * rainy_days_count / total_days_observed, 0) / 10 AS rainy_days_pct,
       round_even(sum(w) / count(w), 0) / 100 + 0 AS overall_avg_wind_speed_kmh,
       max(max_wind_speed_kmh) AS all_time_max_wind_speed_kmh,
       first(dominant_weather ORDER BY votes DESC, dominant_weather) AS most_frequent_weather,
       round_even(sum(feel) / count(feel), 0) / 100 + 0 AS avg_heat_index
FROM days GROUP BY city, country
