WITH documents AS (
    SELECT r.*, c.country, c.lat, c.lon, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM api_responses r LEFT JOIN cities c USING (city)
), arrays AS (
    SELECT *, [CASE WHEN json_type(part) = 'ARRAY' THEN part::JSON[] END
               FOR part IN json_extract(doc, ['$.hourly.time', '$.hourly.temperature_2m',
                                              '$.hourly.relative_humidity_2m', '$.hourly.precipitation',
                                              '$.hourly.wind_speed_10m', '$.hourly.weathercode'])] AS series
    FROM documents
)
SELECT * EXCLUDE (doc, payload), CASE
    WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
    WHEN country IS NULL THEN 'unknown_city'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN list_count(series) < 6 THEN 'missing_field'
    WHEN list_unique([len(part) FOR part IN series]) > 1 THEN 'unequal_lengths'
    WHEN len([t FOR t IN series[1] IF t IS NULL OR (t ->> '$') IS DISTINCT FROM
              strftime(try_strptime(t ->> '$', '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M')]) > 0 THEN 'bad_time'
    WHEN len([x FOR x IN flatten(series[2:6]) IF json_type(x) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')]) > 0
      OR len([x FOR x IN flatten(series[2:3]) IF abs(try_cast(x AS DOUBLE)) >= 999.995]) > 0
      OR len([x FOR x IN flatten(series[4:5]) IF abs(try_cast(x AS DOUBLE)) >= 9999.9995]) > 0
      OR len([x FOR x IN series[6] IF try_cast(x AS DOUBLE) IS DISTINCT FROM try_cast(x AS INT)]) > 0 THEN 'bad_value'
    END AS reason
FROM arrays
