WITH earlier AS (WITH raw_weather AS (FROM raw_weather WHERE ingested_at < '2025-02-28') FROM {extreme_days})
SELECT city, country, record_date,
       CASE WHEN earlier.severity_score IS NULL THEN 'raised' WHEN later.severity_score IS NULL THEN 'withdrawn'
            WHEN later.severity_score > earlier.severity_score THEN 'escalated' ELSE 'eased' END AS change_type,
       earlier.severity_score AS old_score, earlier.severity_level AS old_level,
       later.severity_score AS new_score, later.severity_level AS new_level
FROM {extreme_days} later FULL JOIN earlier USING (city, country, record_date)
WHERE old_score IS DISTINCT FROM new_score
