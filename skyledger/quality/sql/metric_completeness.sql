SELECT city, strftime(clock_hour, '%Y%m')::INT AS record_yyyymm, count(DISTINCT clock_hour) AS expected_hours,
       count(DISTINCT clock_hour) FILTER (recorded_at IS NOT NULL) AS present_hours,
       count(DISTINCT clock_hour) FILTER (temperature_c IS NOT NULL) AS temperature_hours,
       count(DISTINCT clock_hour) FILTER (humidity_pct IS NOT NULL) AS humidity_hours,
       count(DISTINCT clock_hour) FILTER (precipitation_mm IS NOT NULL) AS precipitation_hours,
       count(DISTINCT clock_hour) FILTER (wind_speed_kmh IS NOT NULL) AS wind_hours,
       count(DISTINCT clock_hour) FILTER (weather_code IS NOT NULL) AS code_hours,
       100 * present_hours / expected_hours AS coverage_pct
FROM {expected_hours} GROUP BY city, record_yyyymm
