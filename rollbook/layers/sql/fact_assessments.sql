SELECT
    assessment_id,
    student_id,
    class_id,
    coalesce(subject, 'UNKNOWN') AS subject,
    score,
    max_score,
    TRY_CAST(round(10000 * score::BIGINT / nullif(max_score, 0)) / 100 AS DECIMAL(5, 2))
        AS score_percentage,
    assessment_date
FROM {{bronze_assessments}} AS results
JOIN {{dim_students}} AS students USING (student_id)
WHERE score IS NOT NULL AND max_score IS NOT NULL AND assessment_date IS NOT NULL
