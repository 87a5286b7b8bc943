SELECT * EXCLUDE (received_at, status), received_at AS ingested_at FROM {stream_feed_ingest} WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY city, recorded_at ORDER BY received_at DESC, message_id DESC) = 1
