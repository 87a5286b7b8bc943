SELECT city, lat, lon, min(absent)::DATE AS start_date, max(absent)::DATE AS end_date, count(*) AS missing_hours
FROM (SELECT city, unnest(generate_series(gap_start, gap_end, INTERVAL 1 HOUR)) AS absent FROM {missing_hour_gaps})
JOIN cities USING (city)
WHERE absent < DATE '2025-03-01' - 30
GROUP BY city, lat, lon, date_trunc('month', absent)
