SELECT city, count(audit_at) AS audit_rows, min(audit_at) AS audit_first_at, max(audit_at) AS audit_last_at,
       count(ingested_at) AS raw_rows,
       count(record_date) AS daily_rows, min(record_date) AS daily_first_date, max(record_date) AS daily_last_date
FROM (SELECT city, recorded_at AS audit_at FROM audit_weather
      UNION ALL BY NAME SELECT city, ingested_at FROM raw_weather
      UNION ALL BY NAME SELECT city, record_date FROM {daily_summary})
GROUP BY city
