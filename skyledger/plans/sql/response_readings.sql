SELECT response_id, unnest(range(len(series[1])))::INT AS hour_index, city, country,
       lat AS latitude, lon AS longitude,
       strptime(unnest(series[1]) ->> '$', '%Y-%m-%dT%H:%M') AS recorded_at,
       unnest(series[2])::DOUBLE AS temperature_c, unnest(series[3])::DOUBLE AS humidity_pct,
       unnest(series[4])::DOUBLE AS precipitation_mm, unnest(series[5])::DOUBLE AS wind_speed_kmh,
       unnest(series[6])::INT AS weather_code, fetched_at AS ingested_at
FROM {checked_responses} WHERE reason IS NULL
