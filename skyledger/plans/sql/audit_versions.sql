SELECT city, country, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, recorded_at,
       COLUMNS('_(c|pct|mm|kmh)$')::VARCHAR::FLOAT, weather_code,
       coalesce(ingested_at, TIMESTAMP '2025-03-01') AS ingested_at
FROM audit_weather
