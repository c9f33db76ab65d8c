SELECT
    class_id,
    subject,
    count(*) AS assessments,
    count(DISTINCT student_id) AS students,
    (round(sum(score_percentage * 100) / count(*)) / 100)::DECIMAL(5, 2) AS avg_score,
    min(score_percentage) AS lowest,
    median(score_percentage::DOUBLE)::DECIMAL(6, 3) AS median_score,
    max(score_percentage) AS highest,
    stddev_samp(score_percentage) AS score_stddev
FROM {{fact_assessments}}
WHERE score_percentage IS NOT NULL
GROUP BY ALL
