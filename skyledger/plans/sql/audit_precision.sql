-- The table "readings" in the audit trail's types. Going through text rounds numbers as they are written.
SELECT * REPLACE (
    latitude::VARCHAR::DECIMAL(9, 6) AS latitude, longitude::VARCHAR::DECIMAL(9, 6) AS longitude,
    temperature_c::VARCHAR::DECIMAL(5, 2) AS temperature_c, humidity_pct::VARCHAR::DECIMAL(5, 2) AS humidity_pct,
    precipitation_mm::VARCHAR::DECIMAL(7, 3) AS precipitation_mm,
    wind_speed_kmh::VARCHAR::DECIMAL(7, 3) AS wind_speed_kmh)
FROM readings
