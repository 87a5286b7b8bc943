SELECT city, min(clock_hour) AS gap_start, max(clock_hour) AS gap_end, count(*) AS missing_hours,
       DATE '2025-03-01' - gap_start::DATE > 30 AS needs_backfill
FROM (SELECT *, clock_hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY city ORDER BY clock_hour) AS gap
      FROM {expected_hours} WHERE recorded_at IS NULL)
GROUP BY city, gap
