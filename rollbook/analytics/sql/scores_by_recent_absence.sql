WITH
absences AS (FROM {{student_days}} WHERE NOT is_present),
results AS (
    SELECT
        *,
        (
            SELECT count(*)::INT
            FROM absences
            WHERE absences.student_id = result.student_id
                AND date BETWEEN assessment_date - 14 AND assessment_date - 1
        ) AS days_missed
    FROM {{fact_assessments}} AS result
    WHERE score_percentage IS NOT NULL
)
SELECT
    subject,
    days_missed,
    count(*) AS assessments,
    count(DISTINCT student_id) AS students,
    (round(sum(score_percentage * 100) / count(*)) / 100)::DECIMAL(5, 2) AS avg_score
FROM results
GROUP BY ALL
