SELECT response_id, city, fetched_at, reason FROM {checked_responses} WHERE reason IS NOT NULL
