SELECT (row_number() OVER (ORDER BY city, record_date DESC, country))::INT AS row_no,
       city, country, record_date, avg_temp_c, total_precipitation_mm, dominant_weather
FROM {daily_summary}
QUALIFY row_no <= 10
