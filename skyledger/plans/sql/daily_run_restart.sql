WITH runs AS (
    SELECT fetched_at::DATE AS run_date, count(*) - count(reason) AS responses_loaded,
           count(reason) AS responses_rejected
    FROM {checked_responses} GROUP BY ALL
), loaded AS (
    SELECT run_date, v.* FROM runs JOIN {landed_versions} v ON v.ingested_at::DATE <= run_date
), stored AS (
    SELECT run_date, r.* FROM runs, raw_weather r UNION ALL FROM loaded
), audited AS (
    SELECT run_date, city, recorded_at FROM runs, audit_weather
    UNION ALL SELECT DISTINCT run_date, city, recorded_at FROM loaded ANTI JOIN audit_weather USING (city, recorded_at)
), marts AS (
    -- Putting the run date before each name keeps the marts of the runs apart.
    WITH raw_weather AS (SELECT * EXCLUDE (run_date) REPLACE (run_date::VARCHAR || city AS city) FROM stored)
    SELECT city[:10]::DATE AS run_date, 'daily' AS mart FROM {daily_summary}
    UNION ALL SELECT city[:10]::DATE, 'extreme' FROM {extreme_days}
)
SELECT *, (SELECT count(*) FROM audited WHERE run_date = runs.run_date) AS audit_rows,
       (SELECT count(*) FROM stored WHERE run_date = runs.run_date) AS raw_rows,
       (SELECT count(*) FROM marts WHERE run_date = runs.run_date AND mart = 'daily') AS daily_rows,
       (SELECT count(*) FROM marts WHERE run_date = runs.run_date AND mart = 'extreme') AS extreme_rows
FROM runs
