SELECT city, country, count(y) AS day_count,
       CASE WHEN day_count >= 2 THEN regr_slope(y, x) END AS slope_c_per_day,
       CASE WHEN day_count >= 2 THEN regr_intercept(y, x) END AS start_temp_c,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM (SELECT city, country, avg_temp_c AS y,
             record_date - min(record_date) FILTER (avg_temp_c IS NOT NULL) OVER (PARTITION BY city, country) AS x
      FROM {daily_summary})
GROUP BY city, country
