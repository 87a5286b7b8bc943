SELECT *, strftime(recorded_at, '%Y%m')::INT AS record_yyyymm,
       count(*) OVER (PARTITION BY city, recorded_at) AS merged_rows
FROM {usable_versions}
QUALIFY row_number() OVER (
    PARTITION BY city, recorded_at
    ORDER BY ingested_at DESC, country DESC, latitude DESC, longitude DESC, temperature_c DESC, humidity_pct DESC,
             precipitation_mm DESC, wind_speed_kmh DESC, weather_code DESC) = 1
