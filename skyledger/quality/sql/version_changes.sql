SELECT *, [temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, weather_code] AS measured,
       CASE WHEN row_number() OVER loads = 1 THEN 'first'
            WHEN measured IS DISTINCT FROM lag(measured) OVER loads THEN 'revised' ELSE 'unchanged' END AS kind
FROM {load_versions}
WINDOW loads AS (PARTITION BY city, recorded_at ORDER BY ingested_at)
