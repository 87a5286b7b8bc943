WITH places AS (
    SELECT city, radians(lat) AS north, radians(lon) AS east FROM cities WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT city, neighbour,
       (row_number() OVER (PARTITION BY city ORDER BY distance_km, neighbour))::INT AS neighbour_rank, distance_km
FROM (SELECT a.city, b.city AS neighbour,
             round(2 * 6371 * asin(least(1, sqrt(
                 sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
             ))), 3) AS distance_km
      FROM places a JOIN places b ON b.north BETWEEN a.north - 0.03 AND a.north + 0.03 AND a.city <> b.city)
WHERE distance_km <= 150
QUALIFY neighbour_rank <= 5
