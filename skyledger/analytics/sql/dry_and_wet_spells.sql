WITH days AS (
    SELECT city, country, record_date, max(record_date) OVER (PARTITION BY city, country) AS last_date,
           CASE WHEN total_precipitation_mm > 0 THEN 'wet' WHEN total_precipitation_mm <= 0 THEN 'dry' END AS kind,
           record_date - (row_number() OVER (PARTITION BY city, country, kind ORDER BY record_date))::INT AS run
    FROM {daily_summary}
), spells AS (
    SELECT city, country, kind, min(record_date) AS start_date, count(*) AS n,
           bool_or(record_date = last_date) AS running
    FROM days WHERE kind IS NOT NULL GROUP BY city, country, kind, run
)
SELECT city, country, kind, count(*) AS spell_count, avg(n) AS mean_days, max(n) AS longest_days,
       first(start_date ORDER BY n DESC, start_date) AS longest_start_date, max(if(running, n, 0)) AS current_days
FROM spells GROUP BY ALL
