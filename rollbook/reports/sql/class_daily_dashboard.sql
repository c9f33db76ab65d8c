SELECT
    class_id,
    date,
    total_students,
    present_count,
    absent_count,
    (100 * attendance_rate)::DECIMAL(5, 2) AS attendance_rate_pct,
    assessment_count,
    avg_score
FROM {{class_daily_performance}}
ORDER BY class_id, date
LIMIT 20
