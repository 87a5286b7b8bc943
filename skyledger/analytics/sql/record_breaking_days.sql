WITH measured AS (
    SELECT city, country, record_date, measure, amount, if(measure = 'min_temp_c', -amount, amount) AS merit
    FROM (UNPIVOT {daily_summary} ON max_temp_c, total_precipitation_mm, max_wind_speed_kmh, min_temp_c
          INTO NAME measure VALUE amount)
)
SELECT city, country, d.record_date, measure, d.amount AS new_record,
       first(e.amount ORDER BY e.merit DESC) AS previous_record,
       first(e.record_date ORDER BY e.merit DESC, e.record_date) AS previous_record_date
FROM measured d JOIN measured e USING (city, country, measure)
WHERE e.record_date < d.record_date
GROUP BY city, country, d.record_date, measure, d.amount, d.merit
HAVING count(*) >= 30 AND d.merit > max(e.merit)
