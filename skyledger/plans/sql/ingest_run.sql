WITH responses AS (FROM {checked_responses}), versions AS (FROM {landed_versions})
SELECT city,
       (SELECT count(*) FROM responses r WHERE r.city = c.city AND reason IS NULL) AS responses_loaded,
       (SELECT count(reason) FROM responses r WHERE r.city = c.city) AS responses_rejected,
       appended AS rows_appended, inserted AS audit_rows_inserted,
       appended + (SELECT count(*) FROM raw_weather r WHERE r.city = c.city) AS raw_rows,
       inserted + (SELECT count(*) FROM audit_weather a WHERE a.city = c.city) AS audit_rows
FROM (SELECT city, count(recorded_at) AS appended, count(DISTINCT recorded_at) FILTER (id IS NULL) AS inserted
      FROM cities LEFT JOIN versions USING (city)
      LEFT JOIN (SELECT city, recorded_at, min(id) AS id FROM audit_weather GROUP BY ALL) USING (city, recorded_at)
      GROUP BY city) c
