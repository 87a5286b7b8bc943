SELECT (row_number() OVER (ORDER BY city, n DESC, weather_description))::INT AS row_no, *
FROM (SELECT city, weather_description, count(*) AS n FROM {staged_readings} GROUP BY ALL)
QUALIFY row_no <= 20
