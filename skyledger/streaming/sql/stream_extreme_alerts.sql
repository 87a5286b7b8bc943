WITH raw_weather AS (FROM {latest_messages}) FROM {extreme_days}
