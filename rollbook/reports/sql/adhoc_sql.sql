SELECT
    silver.grade_level,
    is_active,
    count(*) AS students,
    sum(present_days)::BIGINT AS present_days,
    sum(absent_days)::BIGINT AS absent_days,
    sum(total_assessments)::BIGINT AS assessments,
    (
        round(sum(avg_score * 100) / nullif(count(*) FILTER (total_assessments > 0), 0)) / 100
    )::DECIMAL(5, 2) AS avg_score,
    max(_ingested_at) AS last_loaded
FROM {{bronze_students}} AS bronze
JOIN {{student_performance_summary}} AS gold USING (student_id)
JOIN {{dim_students}} AS silver USING (student_id)
GROUP BY ALL
