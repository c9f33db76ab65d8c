WITH
summary AS (
    SELECT
        *,
        round(
            100 * sum(present_days) OVER (PARTITION BY class_id)
            / nullif(sum(total_attendance_days) OVER (PARTITION BY class_id), 0)
        ) AS class_percent
    FROM {{student_performance_summary}}
),
seen AS (
    SELECT student_id, max(date) AS last_present FROM {{student_days}} WHERE is_present GROUP BY ALL
)
SELECT
    student_id,
    class_id,
    absent_days,
    attendance_rate,
    (class_percent / 100)::DECIMAL(5, 2) AS class_rate,
    avg_score,
    last_present
FROM summary
JOIN {{dim_students}} AS students USING (student_id, class_id)
LEFT JOIN seen USING (student_id)
WHERE is_active AND total_attendance_days > 0 AND attendance_rate < 0.80
