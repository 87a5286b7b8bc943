WITH raw_weather AS (FROM {landed_versions})
SELECT city, recorded_at, version_count, a.ingested_at AS first_ingested_at, a.temperature_c AS audit_temperature_c,
       s.ingested_at AS last_ingested_at, s.temperature_c AS current_temperature_c
FROM (SELECT city, recorded_at, count(*) AS version_count FROM raw_weather GROUP BY ALL)
JOIN {landed_first_writes} a USING (city, recorded_at)
JOIN {staged_readings} s USING (city, recorded_at)
