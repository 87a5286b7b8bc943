SELECT model, city, count(*) AS row_count, min(since) AS first_date, max(until) AS last_date
FROM (SELECT 'staged_readings' AS model, city, record_date AS since, record_date AS until FROM {staged_readings}
      UNION ALL SELECT 'daily_summary', city, record_date, record_date FROM {daily_summary}
      UNION ALL SELECT 'city_profile', city, first_record_date, last_record_date FROM {city_profile}
      UNION ALL SELECT 'extreme_days', city, record_date, record_date FROM {extreme_days}
      UNION ALL SELECT 'weekly_trends', city, week_start_date, week_start_date FROM {weekly_trends})
GROUP BY ALL
