WITH stored AS (
    SELECT ingested_at::DATE AS load_date, count(*) AS total_rows,
           count(*) FILTER (city IS NULL OR recorded_at IS NULL) AS unusable_rows
    FROM raw_weather GROUP BY ALL
)
SELECT load_date, total_rows, unusable_rows, total_rows - unusable_rows - count(kind) AS surplus_rows,
       count(*) FILTER (kind = 'first') AS first_versions, count(*) FILTER (kind = 'unchanged') AS unchanged_versions,
       count(*) FILTER (kind = 'revised') AS revised_versions,
       count(*) FILTER (load_date - recorded_at::DATE > 30) AS late_versions
FROM stored LEFT JOIN {version_changes} ON ingested_at::DATE = load_date
GROUP BY load_date, total_rows, unusable_rows
