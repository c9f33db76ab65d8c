WITH listed AS (
    SELECT
        student_id,
        class_id,
        grade_level,
        (round(sum(score_percentage * 100) / count(*)) / 100)::DECIMAL(5, 2) AS avg_score
    FROM {{fact_assessments}} AS results
    JOIN {{dim_students}} AS students USING (student_id, class_id)
    WHERE is_active AND score_percentage IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (PARTITION BY class_id ORDER BY avg_score DESC) AS class_rank,
    rank() OVER (PARTITION BY grade_level ORDER BY avg_score DESC) AS grade_rank,
    rank() OVER (ORDER BY avg_score DESC) AS overall_rank,
    (rank() OVER (ORDER BY avg_score) - 1) / count(*) OVER () AS share_below
FROM listed
