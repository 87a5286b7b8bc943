WITH measured AS (
    UNPIVOT {daily_summary} ON max_temp_c, total_precipitation_mm, avg_wind_speed_kmh, min_temp_c
    INTO NAME measure VALUE day_value
), thresholds AS (
    SELECT city, country, measure,
           list(day_value ORDER BY day_value)[(if(measure = 'min_temp_c', 5, 95) * count(*) + 99) // 100] AS threshold
    FROM measured GROUP BY city, country, measure HAVING count(*) >= 30
)
SELECT city, country, record_date, measure, day_value, threshold
FROM measured JOIN thresholds USING (city, country, measure)
WHERE if(measure = 'min_temp_c', day_value < threshold, day_value > threshold)
