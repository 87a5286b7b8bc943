SELECT city, country, flag, min(record_date) AS start_date, max(record_date) AS end_date, count(*) AS day_count,
       max(severity_score) AS peak_score, first(record_date ORDER BY severity_score DESC, record_date) AS peak_date
FROM (SELECT *, record_date - (row_number() OVER (PARTITION BY city, country, flag ORDER BY record_date))::INT AS run
      FROM (UNPIVOT {extreme_days} ON COLUMNS('^is_') INTO NAME flag VALUE is_set) WHERE is_set)
GROUP BY city, country, flag, run
