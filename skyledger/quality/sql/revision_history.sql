SELECT city, recorded_at, revision, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY city, recorded_at ORDER BY revision) AS valid_to,
       count(*) AS load_count, temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, weather_code
FROM (SELECT *, (count(*) FILTER (kind <> 'unchanged') OVER (PARTITION BY city, recorded_at ORDER BY ingested_at))::INT
                    AS revision
      FROM {version_changes})
GROUP BY city, recorded_at, revision, temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, weather_code
