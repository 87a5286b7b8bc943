WITH staged AS (SELECT *, temperature_c::DECIMAL(18, 3) AS t FROM {staged_readings}),
runs AS (
    SELECT *, recorded_at - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY city ORDER BY recorded_at) AS origin,
           row_number() OVER (PARTITION BY city ORDER BY recorded_at) AS place
    FROM staged
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY city, origin, t ORDER BY place) AS island
    FROM runs WHERE t IS NOT NULL
)
SELECT city, recorded_at, metric, 'range' AS check_name, metric_value
FROM (UNPIVOT staged ON temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh
      INTO NAME metric VALUE metric_value)
WHERE metric_value < if(metric = 'temperature_c', -90, 0)
   OR metric_value > CASE metric WHEN 'temperature_c' THEN 60 WHEN 'humidity_pct' THEN 100 ELSE 400 END
UNION ALL
SELECT s.city, s.recorded_at, 'temperature_c', 'spike', s.temperature_c
FROM staged s
JOIN staged a ON a.city = s.city AND a.recorded_at = s.recorded_at - INTERVAL 1 HOUR
JOIN staged b ON b.city = s.city AND b.recorded_at = s.recorded_at + INTERVAL 1 HOUR
WHERE (s.t - a.t > 10 AND s.t - b.t > 10) OR (a.t - s.t > 10 AND b.t - s.t > 10)
UNION ALL
SELECT city, recorded_at, 'temperature_c', 'stuck', temperature_c
FROM islands QUALIFY count(*) OVER (PARTITION BY city, origin, t, island) >= 12
