WITH days AS (
    SELECT *, date_trunc('week', record_date)::DATE AS monday, round(avg_temp_c * 100) AS t,
           round(avg_wind_speed_kmh * 100) AS w, round(avg_humidity_pct * 100) AS h,
           round(total_precipitation_mm * 1000) AS p,
           count(*) OVER (PARTITION BY city, country, monday, dominant_weather) AS votes
    FROM {daily_summary}
), weeks AS (
    SELECT city, country, isoyear(monday)::INT AS iso_year, weekofyear(monday)::INT AS iso_week,
           monday AS week_start_date,
           round_even(sum(t) / count(t), 0) / 100 + 0 AS avg_temp_c,
           min(min_temp_c) AS min_temp_c, max(max_temp_c) AS max_temp_c,
           sum(p) / 1000 AS total_precipitation_mm, count(*) FILTER (p > 0) AS rainy_days,
           round_even(sum(w) / count(w), 0) / 100 + 0 AS avg_wind_speed_kmh,
           round_even(sum(h) / count(h), 0) / 100 + 0 AS avg_humidity_pct,
           first(dominant_weather ORDER BY votes DESC, dominant_weather) AS dominant_weather,
           count(*) AS days_in_week
    FROM days GROUP BY city, country, monday
)
SELECT *, round(avg_temp_c - lag(avg_temp_c) OVER recent, 2) + 0 AS wow_temp_delta_c,
       round(total_precipitation_mm - lag(total_precipitation_mm) OVER recent, 3) + 0 AS wow_precipitation_delta_mm,
       round_even(sum(round(avg_temp_c * 100)) OVER recent / count(avg_temp_c) OVER recent, 0) / 100 + 0
           AS rolling_4w_avg_temp_c
FROM weeks
WINDOW recent AS (PARTITION BY city ORDER BY week_start_date, country ROWS 3 PRECEDING)
