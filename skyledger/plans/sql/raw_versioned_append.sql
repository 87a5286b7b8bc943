SELECT *, strftime(recorded_at, '%Y%m')::INT AS record_yyyymm FROM (FROM raw_weather UNION ALL FROM {landed_versions})
