SELECT city, window_hours, first(total ORDER BY total DESC)::DOUBLE AS peak_mm,
       first(recorded_at ORDER BY total DESC, recorded_at) AS ended_at,
       first(n ORDER BY total DESC, recorded_at) AS readings
FROM (SELECT *, sum(precipitation_mm::DECIMAL(18, 3)) OVER span AS total, count(*) OVER span AS n
      FROM (SELECT city, recorded_at, precipitation_mm, unnest([1, 3, 6, 24, 72]) AS window_hours
            FROM {staged_readings} WHERE precipitation_mm IS NOT NULL)
      WINDOW span AS (PARTITION BY city, window_hours ORDER BY epoch_us(recorded_at)
                      RANGE window_hours * 3600000000 - 1 PRECEDING))
GROUP BY ALL
