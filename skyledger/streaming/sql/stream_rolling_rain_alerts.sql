SELECT city, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(precipitation_mm) AS readings,
       sum(round_even(precipitation_mm * 1000, 0)) / 1000 AS total_mm,
       if(total_mm > 50, 'extreme', 'heavy') AS rain_level
FROM (SELECT *, date_trunc('hour', recorded_at) - INTERVAL 1 HOUR * unnest(range(24)) AS window_start
      FROM {latest_messages})
GROUP BY city, window_start HAVING total_mm > 20
