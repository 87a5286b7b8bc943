SELECT *, (epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM reading_feed))) - epoch_us(silent_from)) / 36e8
              AS silent_hours,
       if(coalesce(resumed_at, (SELECT max(received_at) FROM reading_feed)) > silent_from + INTERVAL 49 HOUR,
          'error', 'warn') AS status
FROM (SELECT city, received_at AS silent_from,
             lead(received_at) OVER (PARTITION BY city ORDER BY received_at) AS resumed_at
      FROM reading_feed SEMI JOIN cities USING (city))
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM reading_feed)) > silent_from + INTERVAL 25 HOUR
