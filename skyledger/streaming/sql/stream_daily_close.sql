WITH messages AS (
    SELECT *, received_at AS ingested_at, recorded_at::DATE + INTERVAL 30 HOUR AS closes_at
    FROM {stream_feed_ingest} WHERE status = 'accepted'
), raw_weather AS (
    FROM messages WHERE received_at < closes_at AND closes_at <= (SELECT max(received_at) FROM messages)
    QUALIFY row_number() OVER (PARTITION BY city, recorded_at ORDER BY received_at DESC, message_id DESC) = 1
)
FROM {daily_summary}
