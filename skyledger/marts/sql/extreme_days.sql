SELECT *,
       is_heatwave::INT + is_cold_snap::INT + is_heavy_rain::INT + is_extreme_rain::INT
           + is_high_wind::INT + is_storm_day::INT + is_high_humidity::INT AS severity_score,
       ['Advisory', 'Watch', 'Warning'][least(severity_score, 3)] AS severity_level
FROM {flagged_days}
WHERE severity_score > 0
