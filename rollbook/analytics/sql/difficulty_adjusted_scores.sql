WITH RECURSIVE
results AS (
    SELECT
        student_id,
        (class_id, subject, assessment_date) AS test,
        score_percentage::DOUBLE AS percentage,
        avg(score_percentage) OVER () AS mean
    FROM {{fact_assessments}}
    WHERE score_percentage BETWEEN 0 AND 100
),
fitted AS (
    SELECT *, 0::DOUBLE AS ability, 0 AS iteration FROM results
    UNION ALL
    SELECT
        * EXCLUDE (ability, iteration, ease),
        sum(percentage - mean - ease) OVER (PARTITION BY student_id)
            / (count(*) OVER (PARTITION BY student_id) + 1),
        iteration + 1
    FROM (
        SELECT
            *,
            sum(percentage - mean - ability) OVER (PARTITION BY test)
                / (count(*) OVER (PARTITION BY test) + 1) AS ease
        FROM fitted
        WHERE iteration < 10
    )
)
SELECT
    student_id,
    count(*) AS assessments,
    avg(percentage) AS raw_score,
    any_value(mean + ability) AS adjusted_score
FROM fitted
WHERE iteration = 10
GROUP BY ALL
