SELECT city, country, record_date, avg_temp_c, count(avg_temp_c) OVER baseline AS baseline_days,
       CASE WHEN baseline_days >= 10 THEN avg(avg_temp_c) OVER baseline END AS baseline_mean_c,
       CASE WHEN baseline_days >= 10 THEN stddev_samp(round(avg_temp_c * 100)) OVER baseline / 100 END
           AS baseline_stddev_c,
       (avg_temp_c - baseline_mean_c) / nullif(baseline_stddev_c, 0) AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM {daily_summary}
WINDOW baseline AS (PARTITION BY city, country ORDER BY record_date RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)
