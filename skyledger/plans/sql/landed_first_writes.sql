WITH readings AS (
    SELECT * EXCLUDE (response_id, hour_index) FROM {response_readings}
    QUALIFY row_number() OVER (PARTITION BY city, recorded_at ORDER BY ingested_at, response_id, hour_index) = 1
)
FROM {audit_precision}
