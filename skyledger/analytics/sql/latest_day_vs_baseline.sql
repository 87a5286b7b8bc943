WITH daily AS (FROM {daily_summary})
SELECT city, country, record_date,
       round(avg_temp_c - overall_avg_temp_c, 2) AS temp_departure_c,
       round(avg_humidity_pct - overall_avg_humidity_pct, 2) AS humidity_departure_pct,
       round(total_precipitation_mm - avg_daily_precipitation_mm, 3) AS precipitation_departure_mm,
       round(avg_wind_speed_kmh - overall_avg_wind_speed_kmh, 2) AS wind_departure_kmh,
       round(heat_index_approx - avg_heat_index, 2) AS heat_index_departure,
       (SELECT avg(100 * (o.avg_temp_c < d.avg_temp_c)::INT) FROM daily o
        WHERE o.city = d.city AND o.country = d.country) AS warmer_than_pct
FROM daily d JOIN {city_profile} USING (city, country)
WHERE record_date = last_record_date
