WITH daily AS (FROM {daily_summary})
SELECT country, a.dominant_weather AS from_weather, b.dominant_weather AS to_weather, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country, from_weather) AS probability
FROM daily a JOIN daily b USING (city, country)
WHERE b.record_date = a.record_date + 1
GROUP BY country, from_weather, to_weather
