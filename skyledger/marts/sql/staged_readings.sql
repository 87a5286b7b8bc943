SELECT city, country, latitude, longitude, recorded_at,
       recorded_at::DATE AS record_date, hour(recorded_at)::INT AS record_hour,
       isodow(recorded_at)::INT AS day_of_week, month(recorded_at)::INT AS record_month,
       year(recorded_at)::INT AS record_year,
       temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, weather_code,
       coalesce(label, 'Unknown') AS weather_description, ingested_at
FROM {load_versions}
-- WMO present-weather codes of each label, as inclusive ranges.
LEFT JOIN (VALUES (0, 0, 'Clear Sky'), (1, 3, 'Partly Cloudy'), (45, 45, 'Foggy'), (48, 48, 'Foggy'),
                  (51, 67, 'Drizzle / Rain'), (71, 77, 'Snow'), (80, 82, 'Rain Showers'),
                  (95, 99, 'Thunderstorm')) AS codes(low, high, label)
       ON weather_code BETWEEN low AND high
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY city, recorded_at)
