WITH rounded AS (
    SELECT city, country, latitude, longitude, recorded_at,
           CASE WHEN isfinite(COLUMNS('_(c|pct|mm|kmh)$'))
                THEN round_even(COLUMNS('_(c|pct|mm|kmh)$')::DOUBLE * 1000, 0) / 1000 END,
           weather_code, ingested_at
    FROM raw_weather WHERE city IS NOT NULL AND recorded_at IS NOT NULL
), readings AS (
    FROM rounded
    WHERE isfinite(latitude + longitude) AND greatest(abs(latitude), abs(longitude)) < 999.9999995
      AND greatest(abs(temperature_c), abs(humidity_pct), 0) < 999.995
      AND greatest(abs(precipitation_mm), abs(wind_speed_kmh), 0) < 9999.9995
)
FROM {audit_precision}
QUALIFY row_number() OVER (
    PARTITION BY city, recorded_at
    ORDER BY ingested_at, country, latitude, longitude, temperature_c NULLS FIRST, humidity_pct NULLS FIRST,
             precipitation_mm NULLS FIRST, wind_speed_kmh NULLS FIRST, weather_code NULLS FIRST) = 1
