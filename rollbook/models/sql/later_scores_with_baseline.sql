WITH
scored AS (FROM {{fact_assessments}} WHERE score_percentage BETWEEN 0 AND 100),
earlier AS (FROM scored WHERE assessment_date < DATE '2025-02-24'),
means AS (SELECT student_id, avg(score_percentage) AS own_mean FROM earlier GROUP BY student_id)
SELECT
    assessment_id,
    student_id,
    subject,
    score_percentage,
    coalesce(own_mean, (SELECT avg(score_percentage) FROM earlier)) AS baseline
FROM scored
LEFT JOIN means USING (student_id)
WHERE assessment_date >= DATE '2025-02-24' AND EXISTS (FROM earlier)
