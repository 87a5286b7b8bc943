WITH earlier AS (WITH raw_weather AS (FROM raw_weather WHERE ingested_at < '2025-02-28') FROM {city_profile})
SELECT later.*,
       CASE WHEN earlier.city IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS change_type
FROM {city_profile} later LEFT JOIN earlier USING (city, country)
