WITH kept AS (
    SELECT city, record_date, round(avg_temp_c * 100) AS t FROM {daily_summary} SEMI JOIN cities USING (city, country)
)
SELECT own.city, own.record_date, own.t / 100 AS avg_temp_c, count(other.t) AS neighbour_count,
       CASE WHEN neighbour_count >= 2 THEN median(other.t) / 100 END AS neighbour_median_c,
       round(own.t / 100 - neighbour_median_c, 3) AS difference_c, abs(difference_c) > 5 AS is_suspect
FROM kept own
LEFT JOIN {nearest_cities} links ON links.city = own.city
LEFT JOIN kept other ON other.city = links.neighbour AND other.record_date = own.record_date
GROUP BY own.city, own.record_date, own.t
