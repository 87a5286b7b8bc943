WITH raw_weather AS (FROM {landed_versions}) FROM {daily_summary}
