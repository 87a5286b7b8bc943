SELECT city, country, record_date, avg_temp_c, max_temp_c, min_temp_c, total_precipitation_mm,
       avg_wind_speed_kmh, max_wind_speed_kmh, avg_humidity_pct, dominant_weather, heat_index_approx,
       -- The alert thresholds.
       max_temp_c > 35 AS is_heatwave,
       min_temp_c < 10 AS is_cold_snap,
       total_precipitation_mm > 20 AS is_heavy_rain,
       total_precipitation_mm > 50 AS is_extreme_rain,
       avg_wind_speed_kmh > 40 AS is_high_wind,
       dominant_weather = 'Thunderstorm' AS is_storm_day,
       avg_humidity_pct > 85 AS is_high_humidity
FROM {daily_summary}
