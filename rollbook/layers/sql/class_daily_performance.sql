WITH
marked AS (
    SELECT class_id, date, count(*) AS students, count(*) FILTER (is_present) AS present
    FROM {{student_days}}
    GROUP BY ALL
),
assessed AS (
    SELECT
        class_id,
        assessment_date AS date,
        count(DISTINCT student_id) AS students,
        count(*) AS results,
        round(sum(score_percentage * 100) / count(score_percentage)) / 100 AS score
    FROM {{fact_assessments}}
    GROUP BY ALL
),
sizes AS (SELECT class_id, count(*) AS active FROM {{dim_students}} WHERE is_active GROUP BY ALL)
SELECT
    class_id,
    date,
    coalesce(active, 0)::INT AS total_students,
    coalesce(marked.students, 0)::INT AS students_with_attendance,
    coalesce(present, 0)::INT AS present_count,
    coalesce(marked.students - present, 0)::INT AS absent_count,
    coalesce(round(100 * present / marked.students) / 100, 0)::DECIMAL(5, 2) AS attendance_rate,
    coalesce(assessed.students, 0)::INT AS students_with_assessment,
    coalesce(results, 0)::INT AS assessment_count,
    coalesce(score, 0)::DECIMAL(5, 2) AS avg_score
FROM marked
FULL JOIN assessed USING (class_id, date)
LEFT JOIN sizes USING (class_id)
