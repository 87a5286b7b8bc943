WITH matched AS (
    SELECT stored.*, coalesce(exact.target, alike.target) AS target
    FROM raw_weather AS stored
    LEFT JOIN (SELECT city, cities AS target FROM cities) AS exact ON exact.city = stored.city
    LEFT JOIN (
        SELECT lower(nfc_normalize(trim(city, ' '))) AS name_key, any_value(cities) AS target
        FROM cities GROUP BY name_key HAVING count(*) = 1
    ) AS alike ON name_key = lower(nfc_normalize(trim(stored.city, ' ')))
),
repaired AS (
    SELECT * EXCLUDE (target) REPLACE (
        coalesce(target.city, city) AS city, coalesce(target.country, country) AS country,
        coalesce(target.lat, latitude) AS latitude, coalesce(target.lon, longitude) AS longitude
    )
    FROM matched
),
changes AS (
    SELECT target.city AS listed_city, recorded_at::DATE AS changed_date, count(*) AS repaired_rows
    FROM matched
    WHERE city != target.city OR country != target.country OR latitude != target.lat OR longitude != target.lon
    GROUP BY ALL
)
SELECT daily.*, coalesce(repaired_rows, 0) AS repaired_rows
FROM (WITH raw_weather AS (FROM repaired) FROM {daily_summary}) AS daily
LEFT JOIN changes ON listed_city = city AND changed_date = record_date
