WITH raw_weather AS (FROM {audit_versions}) FROM {daily_summary}
