SELECT city, cities.city IS NOT NULL AS is_listed, last_ingested_at,
       epoch(TIMESTAMP '2025-03-01 06:00' - last_ingested_at) / 3600 AS age_hours,
       CASE WHEN age_hours <= 25 THEN 'pass' WHEN age_hours <= 49 THEN 'warn' WHEN age_hours > 49 THEN 'error'
            ELSE 'never_loaded' END AS status
FROM cities
FULL JOIN (SELECT city, max(ingested_at) AS last_ingested_at FROM raw_weather WHERE city IS NOT NULL GROUP BY city)
USING (city)
