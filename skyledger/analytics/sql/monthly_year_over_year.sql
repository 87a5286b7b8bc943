WITH months AS (
    SELECT city, country, record_year, record_month, count(*) AS day_count,
           round_even(sum(round(avg_temp_c * 100)) / count(avg_temp_c), 0) / 100 + 0 AS avg_temp_c,
           sum(total_precipitation_mm::DECIMAL(18, 3))::DOUBLE AS total_precipitation_mm
    FROM {daily_summary} GROUP BY ALL
)
SELECT m.*, coalesce(p.day_count, 0) AS prior_day_count, round(m.avg_temp_c - p.avg_temp_c, 2) AS yoy_temp_delta_c,
       round(m.total_precipitation_mm - p.total_precipitation_mm, 3) AS yoy_precipitation_delta_mm
FROM months m
LEFT JOIN months p ON p.city = m.city AND p.country = m.country
                  AND p.record_month = m.record_month AND p.record_year = m.record_year - 1
