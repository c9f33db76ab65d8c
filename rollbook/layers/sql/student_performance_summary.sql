WITH
marked AS (
    SELECT student_id, count(*) AS marked_days, count(*) FILTER (is_present) AS present
    FROM {{student_days}}
    GROUP BY ALL
),
assessed AS (
    SELECT
        student_id,
        count(*) AS results,
        round(sum(score_percentage * 100) / count(score_percentage)) / 100 AS mean,
        min(score) AS min_score,
        max(score) AS max_score
    FROM {{fact_assessments}}
    GROUP BY ALL
)
SELECT
    student_id,
    class_id,
    student_name,
    coalesce(marked_days, 0)::INT AS total_attendance_days,
    coalesce(present, 0)::INT AS present_days,
    coalesce(marked_days - present, 0)::INT AS absent_days,
    coalesce(round(100 * present / marked_days) / 100, 0)::DECIMAL(5, 2) AS attendance_rate,
    coalesce(results, 0)::INT AS total_assessments,
    coalesce(mean, 0)::DECIMAL(5, 2) AS avg_score,
    min_score,
    max_score
FROM {{dim_students}} AS students
LEFT JOIN marked USING (student_id)
LEFT JOIN assessed USING (student_id)
