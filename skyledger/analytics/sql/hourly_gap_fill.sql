WITH anchors AS (
    SELECT city, recorded_at, temperature_c FROM {staged_readings}
    WHERE temperature_c IS NOT NULL AND recorded_at = date_trunc('hour', recorded_at)
), hours AS (
    SELECT city, unnest(generate_series(min(recorded_at), max(recorded_at), INTERVAL 1 HOUR)) AS recorded_at
    FROM anchors GROUP BY city
)
SELECT h.city, h.recorded_at,
       a.temperature_c + (b.temperature_c - a.temperature_c) * epoch(h.recorded_at - a.recorded_at)
                         / greatest(epoch(b.recorded_at - a.recorded_at), 1) AS temperature_c,
       a.recorded_at < h.recorded_at AS is_filled
FROM hours h
ASOF JOIN anchors a ON a.city = h.city AND h.recorded_at >= a.recorded_at
ASOF JOIN anchors b ON b.city = h.city AND h.recorded_at <= b.recorded_at
WHERE b.recorded_at - a.recorded_at <= INTERVAL 6 HOUR
