WITH errors AS (
    SELECT ceil(epoch(recorded_at - INTERVAL 3 HOUR - a.ingested_at) / 3600)::BIGINT AS lead_hours,
           a.temperature_c - s.temperature_c AS temperature_c, a.humidity_pct - s.humidity_pct AS humidity_pct,
           a.precipitation_mm - s.precipitation_mm AS precipitation_mm,
           a.wind_speed_kmh - s.wind_speed_kmh AS wind_speed_kmh
    FROM audit_weather a JOIN {staged_readings} s USING (city, recorded_at)
    WHERE a.ingested_at < recorded_at - INTERVAL 3 HOUR AND s.ingested_at >= recorded_at - INTERVAL 3 HOUR
)
SELECT lead_hours, metric, count(*) AS pair_count, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM (UNPIVOT errors ON COLUMNS(* EXCLUDE (lead_hours)) INTO NAME metric VALUE e)
GROUP BY ALL
