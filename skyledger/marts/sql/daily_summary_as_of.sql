SELECT TIMESTAMP '2025-02-01' AS as_of, *
FROM (WITH raw_weather AS (FROM raw_weather WHERE ingested_at <= '2025-02-01') FROM {daily_summary})
UNION ALL
SELECT TIMESTAMP '2025-02-15', *
FROM (WITH raw_weather AS (FROM raw_weather WHERE ingested_at <= '2025-02-15') FROM {daily_summary})
UNION ALL
SELECT TIMESTAMP '2025-02-28', *
FROM (WITH raw_weather AS (FROM raw_weather WHERE ingested_at <= '2025-02-28') FROM {daily_summary})
