-- Every clock hour from a city's first reading to its last, with a row for each of its readings or one of nulls.
WITH staged AS (SELECT *, date_trunc('hour', recorded_at) AS clock_hour FROM {staged_readings})
FROM (SELECT city, unnest(generate_series(min(clock_hour), max(clock_hour), INTERVAL 1 HOUR)) AS clock_hour
      FROM staged GROUP BY city)
LEFT JOIN staged USING (city, clock_hour)
