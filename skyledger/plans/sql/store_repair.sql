SELECT *, strftime(recorded_at, '%Y%m')::INT AS record_yyyymm
FROM {audit_versions} ANTI JOIN raw_weather USING (city, recorded_at)
