WITH hours AS (
    SELECT *, temperature_c::DECIMAL(18, 3) * 100 AS t, humidity_pct::DECIMAL(18, 3) * 100 AS h,
           wind_speed_kmh::DECIMAL(18, 3) * 100 AS w,
           count(*) OVER (PARTITION BY city, country, record_date, weather_description) AS votes
    FROM {staged_readings}
), days AS (
    SELECT city, country, record_date, record_month, record_year, day_of_week,
           round_even(sum(t)::DOUBLE / count(t), 0) / 100 + 0 AS avg_temp_c,
           round_even(min(t)::DOUBLE, 0) / 100 + 0 AS min_temp_c,
           round_even(max(t)::DOUBLE, 0) / 100 + 0 AS max_temp_c,
           round_even(sum(h)::DOUBLE / count(h), 0) / 100 + 0 AS avg_humidity_pct,
           sum(precipitation_mm::DECIMAL(18, 3))::DOUBLE AS total_precipitation_mm,
           round_even(sum(w)::DOUBLE / count(w), 0) / 100 + 0 AS avg_wind_speed_kmh,
           round_even(max(w)::DOUBLE, 0) / 100 + 0 AS max_wind_speed_kmh,
           first(weather_description ORDER BY votes DESC, weather_description) AS dominant_weather,
           count(*) AS hourly_records_count
    FROM hours GROUP BY ALL
)
SELECT days.*,
       CASE WHEN t > -237.7
            THEN round_even((t + 0.33 * (h / 100) * 6.105 * exp(17.27 * t / (237.7 + t)) - 4) * 100, 0) / 100 + 0
       END AS heat_index_approx
FROM days, LATERAL (SELECT avg_temp_c AS t, avg_humidity_pct AS h)
