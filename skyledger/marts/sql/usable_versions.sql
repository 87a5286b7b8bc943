SELECT * REPLACE (
    CASE WHEN isfinite(temperature_c) AND abs(temperature_c) <= 1e6 THEN temperature_c END AS temperature_c,
    CASE WHEN isfinite(humidity_pct) AND abs(humidity_pct) <= 1e6 THEN humidity_pct END AS humidity_pct,
    CASE WHEN isfinite(precipitation_mm) AND abs(precipitation_mm) <= 1e6 THEN precipitation_mm END AS precipitation_mm,
    CASE WHEN isfinite(wind_speed_kmh) AND abs(wind_speed_kmh) <= 1e6 THEN wind_speed_kmh END AS wind_speed_kmh)
FROM raw_weather
WHERE city IS NOT NULL AND recorded_at IS NOT NULL
