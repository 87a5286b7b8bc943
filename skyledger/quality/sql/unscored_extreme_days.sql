WITH judged AS (
    SELECT city, country, record_date, map_entries(MAP {
        'is_heatwave': is_heatwave,
        'is_cold_snap': is_cold_snap,
        'is_heavy_rain': is_heavy_rain,
        'is_extreme_rain': is_extreme_rain,
        'is_high_wind': is_high_wind,
        'is_storm_day': is_storm_day,
        'is_high_humidity': is_high_humidity
    }) AS flags
    FROM {flagged_days}
)
SELECT city, country, record_date, len([flag FOR flag IN flags IF flag.value])::INT AS least_score,
       array_to_string([flag.key FOR flag IN flags IF flag.value], ',') AS set_flags,
       array_to_string([flag.key FOR flag IN flags IF flag.value IS NULL], ',') AS unknown_flags
FROM judged
WHERE len([flag FOR flag IN flags IF flag.value]) > 0 AND len([flag FOR flag IN flags IF flag.value IS NULL]) > 0
