SELECT country, (row_number() OVER (PARTITION BY country ORDER BY severity_per_day DESC, city))::INT AS risk_rank,
       * EXCLUDE (country)
FROM (SELECT city, country, count(*) AS day_count, count(severity_score) AS extreme_day_count,
             sum(severity_score)::BIGINT AS severity_total, severity_total / day_count AS severity_per_day
      FROM {daily_summary} LEFT JOIN {extreme_days} USING (city, country, record_date)
      GROUP BY city, country HAVING day_count >= 30 AND extreme_day_count > 0)
QUALIFY risk_rank <= 5
