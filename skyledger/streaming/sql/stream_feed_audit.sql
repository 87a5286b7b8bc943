WITH readings AS (
    SELECT * EXCLUDE (received_at, status), received_at AS ingested_at
    FROM {stream_feed_ingest} ANTI JOIN audit_weather USING (city, recorded_at)
    WHERE status = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY city, recorded_at ORDER BY received_at, message_id) = 1
)
FROM {audit_precision}
