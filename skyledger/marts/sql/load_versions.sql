SELECT * REPLACE (
    round_even(temperature_c::DOUBLE * 1000, 0) / 1000 + 0 AS temperature_c,
    round_even(humidity_pct::DOUBLE * 1000, 0) / 1000 + 0 AS humidity_pct,
    round_even(precipitation_mm::DOUBLE * 1000, 0) / 1000 + 0 AS precipitation_mm,
    round_even(wind_speed_kmh::DOUBLE * 1000, 0) / 1000 + 0 AS wind_speed_kmh)
FROM {usable_versions} v
QUALIFY row_number() OVER (
    PARTITION BY city, recorded_at, ingested_at
    ORDER BY country DESC, latitude DESC, longitude DESC, v.temperature_c DESC, v.humidity_pct DESC,
             v.precipitation_mm DESC, v.wind_speed_kmh DESC, weather_code DESC) = 1
