SELECT city, country, record_hour, count(*) AS readings, avg(temperature_c) AS mean_temp_c,
       avg(humidity_pct) AS mean_humidity_pct, avg(wind_speed_kmh) AS mean_wind_speed_kmh,
       avg(100 * (precipitation_mm > 0)::INT) AS rain_chance_pct,
       first(weather_description ORDER BY votes DESC, weather_description) AS dominant_weather
FROM (SELECT *, count(*) OVER (PARTITION BY city, country, record_hour, weather_description) AS votes
      FROM {staged_readings})
GROUP BY ALL
