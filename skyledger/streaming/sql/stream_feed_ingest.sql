WITH fields AS (
    SELECT f.*, c.country, c.lat, c.lon, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc,
           doc ->> 'recorded_at' AS written, try_strptime(written, '%Y-%m-%dT%H:%M') AS moment,
           json_extract(doc, ['temperature_c', 'humidity_pct', 'precipitation_mm', 'wind_speed_kmh', 'weather_code'])
               AS parts,
           [try_cast(part AS DOUBLE) FOR part IN parts] AS numbers
    FROM reading_feed f LEFT JOIN cities c USING (city)
), judged AS (
    SELECT *, CASE
        WHEN country IS NULL THEN 'unknown_city'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN moment IS NULL OR strftime(moment, '%Y-%m-%dT%H:%M') <> written THEN 'bad_time'
        WHEN len([x FOR x IN parts IF json_type(x) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')]) > 0
          OR greatest(abs(numbers[1]), abs(numbers[2])) >= 999.995
          OR greatest(abs(numbers[3]), abs(numbers[4])) >= 9999.9995
          OR numbers[5] IS DISTINCT FROM try_cast(numbers[5] AS INT) THEN 'bad_value'
        ELSE 'accepted' END AS status
    FROM fields
)
SELECT message_id, city, received_at, status, country, lat AS latitude, lon AS longitude, moment AS recorded_at,
       numbers[1] AS temperature_c, numbers[2] AS humidity_pct, numbers[3] AS precipitation_mm,
       numbers[4] AS wind_speed_kmh, numbers[5]::INT AS weather_code
FROM judged WHERE status = 'accepted'
UNION ALL BY NAME
SELECT message_id, city, received_at, status FROM judged WHERE status <> 'accepted'
