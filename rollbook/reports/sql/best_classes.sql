SELECT
    class_id,
    (round(sum(avg_score * 100) / count(*)) / 100)::DECIMAL(5, 2) AS overall_avg_score,
    count(*) AS days_with_assessments,
    sum(assessment_count)::BIGINT AS total_assessments
FROM {{class_daily_performance}}
WHERE assessment_count > 0
GROUP BY ALL
ORDER BY overall_avg_score DESC, class_id
