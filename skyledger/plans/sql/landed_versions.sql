SELECT city, country, latitude, longitude, recorded_at, temperature_c::FLOAT AS temperature_c,
       humidity_pct::FLOAT AS humidity_pct, precipitation_mm::FLOAT AS precipitation_mm,
       wind_speed_kmh::FLOAT AS wind_speed_kmh, weather_code, ingested_at
FROM {response_readings}
