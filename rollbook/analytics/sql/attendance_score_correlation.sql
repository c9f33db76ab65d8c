SELECT
    grade_level,
    count(*) AS students,
    if(
        count(DISTINCT attendance_rate) > 1 AND count(DISTINCT avg_score) > 1,
        corr(avg_score, attendance_rate),
        NULL
    ) AS correlation,
    if(count(DISTINCT attendance_rate) > 1, regr_slope(avg_score, attendance_rate), NULL) AS slope,
    if(count(DISTINCT attendance_rate) > 1, regr_intercept(avg_score, attendance_rate), NULL)
        AS intercept
FROM {{student_performance_summary}} AS summary
JOIN {{dim_students}} AS roster USING (student_id)
WHERE total_attendance_days > 0 AND total_assessments > 0
GROUP BY ALL
