SELECT country, date_trunc('hour', recorded_at) AS window_start, count(*) AS message_count,
       count(*) FILTER (delay > 3600) AS late_count, count(*) FILTER (delay < 0) AS early_count,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(recorded_at - INTERVAL 3 HOUR)) / 1e6 AS delay
      FROM {stream_feed_ingest} WHERE status = 'accepted')
GROUP BY ALL
