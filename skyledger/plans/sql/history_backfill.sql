WITH backfill AS (FROM {landed_versions} WHERE recorded_at::DATE BETWEEN '2024-10-01' AND '2025-01-29'),
known AS (SELECT DISTINCT city, recorded_at::DATE AS record_date FROM raw_weather),
days AS (WITH raw_weather AS (FROM raw_weather UNION ALL FROM backfill) FROM {daily_summary})
SELECT days.*, known.city IS NULL AS is_new_day
FROM days
SEMI JOIN backfill ON backfill.city = days.city AND backfill.recorded_at::DATE = days.record_date
LEFT JOIN known ON known.city = days.city AND known.record_date = days.record_date
