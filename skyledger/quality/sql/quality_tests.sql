WITH staged AS (FROM {staged_readings}), daily AS (FROM {daily_summary}), profile AS (FROM {city_profile}),
extreme AS (FROM {extreme_days}), weekly AS (FROM {weekly_trends}),
nulls AS (
    SELECT 'staged_readings' AS model, count(*) - count(COLUMNS(['city', 'recorded_at', 'weather_description']))
    FROM staged
    UNION ALL BY NAME
    SELECT 'daily_summary' AS model,
           count(*) - count(COLUMNS(['city', 'record_date', 'avg_temp_c', 'hourly_records_count']))
    FROM daily
    UNION ALL BY NAME
    SELECT 'city_profile' AS model, count(*) - count(COLUMNS(['city', 'country', 'overall_avg_temp_c'])) FROM profile
    UNION ALL BY NAME
    SELECT 'extreme_days' AS model,
           count(*) - count(COLUMNS(['city', 'record_date', 'severity_score', 'severity_level']))
    FROM extreme
    UNION ALL BY NAME
    SELECT 'weekly_trends' AS model, count(*) - count(COLUMNS(['city', 'week_start_date', 'avg_temp_c'])) FROM weekly
), results AS (
    SELECT model, 'not_null' AS test, column_names, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)) INTO NAME column_names VALUE failures)
    UNION ALL SELECT 'daily_summary', 'unique', 'city,record_date', count(*)
    FROM (SELECT 1 FROM daily GROUP BY city, record_date HAVING count(*) > 1)
    UNION ALL SELECT 'city_profile', 'unique', 'city,country', count(*)
    FROM (SELECT 1 FROM profile GROUP BY city, country HAVING count(*) > 1)
    UNION ALL SELECT 'weekly_trends', 'unique', 'city,week_start_date', count(*)
    FROM (SELECT 1 FROM weekly GROUP BY city, week_start_date HAVING count(*) > 1)
    UNION ALL SELECT 'staged_readings', 'accepted_values', 'weather_description', count(DISTINCT weather_description)
    FROM staged WHERE weather_description NOT IN (
        'Clear Sky', 'Partly Cloudy', 'Foggy', 'Drizzle / Rain', 'Snow', 'Rain Showers', 'Thunderstorm', 'Unknown')
    UNION ALL SELECT 'extreme_days', 'accepted_values', 'severity_level', count(DISTINCT severity_level)
    FROM extreme WHERE severity_level NOT IN ('Advisory', 'Watch', 'Warning')
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
