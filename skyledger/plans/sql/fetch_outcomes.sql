SELECT city, count(response_id) AS responses, count(reason) AS rejected,
       coalesce(sum(len(series[1])) FILTER (reason IS NULL), 0)::BIGINT AS readings,
       last(reason ORDER BY fetched_at, response_id) FILTER (reason IS NOT NULL) AS last_rejection,
       readings = 0 AS needs_retry
FROM cities LEFT JOIN (FROM {checked_responses} WHERE fetched_at::DATE = '2025-03-01') USING (city)
GROUP BY city
