WITH wet AS (
    SELECT city, recorded_at, precipitation_mm,
           recorded_at - lag(recorded_at) OVER (PARTITION BY city ORDER BY recorded_at) > INTERVAL 6 HOUR AS opens
    FROM {staged_readings} WHERE precipitation_mm > 0
)
SELECT city, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS wet_readings,
       sum(precipitation_mm::DECIMAL(18, 3))::DOUBLE AS total_mm, max(precipitation_mm) AS peak_mm,
       first(recorded_at ORDER BY precipitation_mm DESC, recorded_at) AS peak_at, total_mm > 20 AS is_heavy
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY recorded_at) AS event_no FROM wet)
GROUP BY city, event_no
