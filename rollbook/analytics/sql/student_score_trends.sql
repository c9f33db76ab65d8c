SELECT
    student_id,
    subject,
    count(*) AS assessments,
    min(assessment_date) AS first_date,
    max(assessment_date) AS last_date,
    30 * regr_slope(score_percentage, assessment_date - DATE '2025-01-01') AS points_per_30_days
FROM {{fact_assessments}}
WHERE score_percentage IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT assessment_date) >= 3
