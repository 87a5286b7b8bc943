"""User-facing catalog descriptions for the staging view, the marts and their columns."""

from skyledger.marts.extreme import FLAG_THRESHOLDS

MODEL_DESCRIPTIONS = {
    "staged_readings": "The current version of every city and hour, cleaned, dated and labelled.",
    "daily_summary": "One row per city, country and date, summarising its hourly readings.",
    "city_profile": "One row per city and country with its all-time means and records.",
    "extreme_days": "The days that break at least one alert threshold, with their severity.",
    "weekly_trends": "One row per city, country and ISO week, with the change from the weeks before.",
}

COLUMN_DESCRIPTIONS = {
    "city": "The name of the city, exactly as it was loaded.",
    "country": "The country that the city was listed under when the readings were loaded.",
    "latitude": "Degrees north of the equator.",
    "longitude": "Degrees east of Greenwich.",
    "recorded_at": "The time of the reading, on the clock at UTC+3.",
    "record_date": "The calendar date at UTC+3.",
    "record_hour": "The hour of the day, from 0 to 23.",
    "day_of_week": "1 for Monday up to 7 for Sunday.",
    "record_month": "The month of the year, from 1 to 12.",
    "record_year": "The calendar year.",
    "temperature_c": "Air temperature in degrees Celsius.",
    "humidity_pct": "Relative humidity in percent.",
    "precipitation_mm": "Precipitation in that hour, in millimetres.",
    "wind_speed_kmh": "Wind speed in kilometres per hour.",
    "weather_code": "The present-weather code as it was delivered.",
    "weather_description": "The label of the weather code; Unknown if it has none.",
    "ingested_at": "When this version was loaded, in UTC.",
    "avg_temp_c": "Mean temperature of the period, in degrees Celsius.",
    "min_temp_c": "Lowest hourly temperature of the period, in degrees Celsius.",
    "max_temp_c": "Highest hourly temperature of the period, in degrees Celsius.",
    "avg_humidity_pct": "Mean relative humidity of the period, in percent.",
    "total_precipitation_mm": "All precipitation of the period, in millimetres.",
    "avg_wind_speed_kmh": "Mean wind speed of the period, in kilometres per hour.",
    "max_wind_speed_kmh": "Highest hourly wind speed of the day, in kilometres per hour.",
    "dominant_weather": "The most frequent label of the period; of equals, the alphabetically first.",
    "hourly_records_count": "How many readings the day has; a complete one has 24.",
    "heat_index_approx": "How warm the day felt, from its mean temperature and humidity, in degrees Celsius.",
    "first_record_date": "The first date with a reading.",
    "last_record_date": "The last date with a reading.",
    "total_days_observed": "How many dates have a reading.",
    "overall_avg_temp_c": "Mean of the daily mean temperatures, in degrees Celsius.",
    "all_time_min_temp_c": "Lowest temperature on record, in degrees Celsius.",
    "all_time_max_temp_c": "Highest temperature on record, in degrees Celsius.",
    "temp_range_c": "Degrees between the lowest and the highest temperature on record.",
    "overall_avg_humidity_pct": "Mean of the daily mean humidities, in percent.",
    "avg_daily_precipitation_mm": "Mean precipitation per day, in millimetres.",
    "wettest_day_precipitation_mm": "The most precipitation on any one day, in millimetres.",
    "rainy_days_count": "How many days had any precipitation.",
    "rainy_days_pct": "The days with precipitation, in percent of all days observed.",
    "overall_avg_wind_speed_kmh": "Mean of the daily mean wind speeds, in kilometres per hour.",
    "all_time_max_wind_speed_kmh": "Highest wind speed on record, in kilometres per hour.",
    "most_frequent_weather": "The label that dominated the most days.",
    "avg_heat_index": "Mean of how warm the days felt, in degrees Celsius.",
    **{
        flag: f"Whether {column} {comparison} {limit}."
        for flag, (column, comparison, limit) in FLAG_THRESHOLDS.items()
    },
    "severity_score": "How many of the seven flags are set.",
    "severity_level": "Advisory for one flag, Watch for two and Warning for more.",
    "iso_year": "The year that the ISO week belongs to.",
    "iso_week": "The number of the ISO week, from 1 to 53.",
    "week_start_date": "The Monday of the week.",
    "rainy_days": "How many days of the week had any precipitation.",
    "days_in_week": "How many days of the week have a reading.",
    "wow_temp_delta_c": "Change of the mean temperature since the city's previous weekly row.",
    "wow_precipitation_delta_mm": "Change of the precipitation since the city's previous weekly row.",
    "rolling_4w_avg_temp_c": "Mean temperature of this and the city's three previous weekly rows.",
}
