SELECT city, country, recorded_at, round_even(COLUMNS('_(c|pct|mm|kmh)$') * 1000, 0) / 1000, weather_code,
       ingested_at, message_id IS NOT NULL AS from_feed
FROM (FROM {staged_readings} UNION ALL BY NAME FROM {latest_messages})
QUALIFY row_number() OVER (PARTITION BY city, recorded_at ORDER BY ingested_at DESC, from_feed DESC) = 1
