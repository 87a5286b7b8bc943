SELECT lower(nfc_normalize(trim(city, ' '))) AS name_key, city, country, latitude, longitude,
       count(*) OVER (PARTITION BY name_key) AS identity_count, count(*) AS row_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_weather WHERE city IS NOT NULL
GROUP BY city, country, latitude, longitude
QUALIFY identity_count > 1
