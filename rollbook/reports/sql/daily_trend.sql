SELECT
    date,
    count(*) AS active_classes,
    sum(present_count)::BIGINT AS total_present,
    sum(absent_count)::BIGINT AS total_absent,
    (round(sum(attendance_rate * 100) / count(*)) / 100)::DECIMAL(5, 2) AS avg_attendance,
    (round(sum(avg_score * 100) / count(*)) / 100)::DECIMAL(5, 2) AS avg_score
FROM {{class_daily_performance}}
GROUP BY ALL
ORDER BY ALL
