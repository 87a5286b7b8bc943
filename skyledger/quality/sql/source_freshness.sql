SELECT *, epoch(checked_at - last_ingested_at) / 3600 AS age_hours,
       CASE WHEN age_hours <= 25 THEN 'pass' WHEN age_hours <= 49 THEN 'warn' ELSE 'error' END AS status
FROM (SELECT unnest(['2025-03-01 06:00', '2025-03-02 06:00', '2025-03-03 06:00']::TIMESTAMP[]) AS checked_at,
             max(ingested_at) AS last_ingested_at
      FROM raw_weather)
