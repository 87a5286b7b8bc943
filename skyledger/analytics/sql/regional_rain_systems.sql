WITH RECURSIVE members AS (
    SELECT row_number() OVER (ORDER BY record_date, city) AS id, city, record_date, floor(lat) AS y, floor(lon) AS x
    FROM {daily_summary} JOIN cities USING (city, country)
    WHERE total_precipitation_mm > 20 AND abs(lat) <= 90 AND abs(lon) <= 180
), links AS (
    SELECT a.id, b.id AS other
    FROM members a JOIN members b ON b.record_date BETWEEN a.record_date - 1 AND a.record_date + 1
    WHERE abs(a.y - b.y) <= 1 AND (abs(a.x - b.x) <= 1 OR abs(a.x - b.x) >= 359)
), reached AS (
    SELECT id AS origin, id FROM members
    UNION SELECT origin, other FROM reached JOIN links USING (id) WHERE other > origin
)
SELECT city, record_date, min(record_date) OVER whole AS system_start_date, arg_min(city, id) OVER whole AS system_city,
       max(record_date) OVER whole AS system_end_date, count(*) OVER whole AS system_size,
       count(DISTINCT city) OVER whole AS system_city_count
FROM members JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
WINDOW whole AS (PARTITION BY origin)
