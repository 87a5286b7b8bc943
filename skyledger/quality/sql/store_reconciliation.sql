WITH first_writes AS (
    SELECT DISTINCT ON (city, recorded_at) * FROM audit_weather ORDER BY ingested_at NULLS LAST, id
), pairs AS (
    SELECT city, recorded_at, a.id IS NOT NULL AS in_audit, s.ingested_at IS NOT NULL AS in_raw,
           [a.temperature_c, a.humidity_pct, a.precipitation_mm, a.wind_speed_kmh, a.weather_code]::DECIMAL(18, 3)[]
               AS first_values,
           [s.temperature_c, s.humidity_pct, s.precipitation_mm, s.wind_speed_kmh, s.weather_code]::DECIMAL(18, 3)[]
               AS last_values
    FROM first_writes a FULL JOIN {staged_readings} s USING (city, recorded_at)
)
SELECT city, strftime(recorded_at, '%Y%m')::INT AS record_yyyymm,
       count(*) FILTER (NOT in_raw) AS only_audit, count(*) FILTER (NOT in_audit) AS only_raw,
       count(*) FILTER (in_raw AND in_audit AND first_values IS NOT DISTINCT FROM last_values) AS same_values,
       count(*) FILTER (in_raw AND in_audit AND first_values IS DISTINCT FROM last_values) AS revised,
       max(abs(first_values[1] - last_values[1]))::DOUBLE AS max_temp_change_c
FROM pairs GROUP BY ALL
