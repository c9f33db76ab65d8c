SELECT
    class_id,
    count(*) AS total_days,
    (round(sum(attendance_rate * 10000) / count(*)) / 100)::DECIMAL(5, 2)
        AS avg_attendance_rate_pct,
    (round(sum(avg_score * 100) / count(*)) / 100)::DECIMAL(5, 2) AS overall_avg_score,
    sum(present_count)::BIGINT AS total_present,
    sum(absent_count)::BIGINT AS total_absent
FROM {{class_daily_performance}}
GROUP BY ALL
ORDER BY ALL
