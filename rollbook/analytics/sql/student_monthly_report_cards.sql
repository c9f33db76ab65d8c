WITH
marked AS (
    SELECT
        student_id,
        date_trunc('month', date)::DATE AS month_start,
        count(*) AS marked_days,
        count(*) FILTER (is_present) AS present
    FROM {{student_days}}
    GROUP BY ALL
),
results AS (
    SELECT *, date_trunc('month', assessment_date)::DATE AS month_start FROM {{fact_assessments}}
),
assessed AS (
    SELECT
        student_id,
        month_start,
        count(*) AS taken,
        (round(sum(score_percentage * 100) / count(score_percentage)) / 100)::DECIMAL(5, 2) AS mean
    FROM results
    GROUP BY ALL
),
subjects AS (
    SELECT student_id, month_start, subject, round(sum(score_percentage * 100) / count(*)) AS points
    FROM results
    WHERE score_percentage IS NOT NULL
    GROUP BY ALL
),
best AS (
    SELECT student_id, month_start, first(subject ORDER BY points DESC, subject) AS best_subject
    FROM subjects
    GROUP BY ALL
),
month_before AS (
    SELECT student_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, mean AS mean_before
    FROM assessed
)
SELECT
    student_id,
    month_start,
    coalesce(marked_days, 0)::INT AS attendance_days,
    coalesce(present, 0)::INT AS present_days,
    coalesce(taken, 0) AS assessments,
    mean AS avg_score,
    best_subject,
    (mean - mean_before)::DECIMAL(6, 2) AS score_change
FROM marked
FULL JOIN assessed USING (student_id, month_start)
LEFT JOIN best USING (student_id, month_start)
LEFT JOIN month_before USING (student_id, month_start)
