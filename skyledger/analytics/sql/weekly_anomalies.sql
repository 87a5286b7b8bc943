WITH changes AS (SELECT *, round(wow_temp_delta_c * 100) AS d FROM {weekly_trends} WHERE wow_temp_delta_c IS NOT NULL)
SELECT city, country, week_start_date, wow_temp_delta_c, middle / 100 AS median_delta_c, spread / 100 AS mad_c,
       CASE WHEN n >= 5 AND spread > 0 THEN abs(d - middle) > 4 * spread END AS is_anomaly
FROM changes
JOIN (SELECT city, median(d) AS middle, mad(d) AS spread, count(*) AS n FROM changes GROUP BY city) USING (city)
