WITH marked AS (
    SELECT
        *,
        NOT bool_or(is_present) OVER (PARTITION BY student_id ORDER BY date DESC) AS is_in_streak
    FROM {{student_days}}
)
SELECT
    student_id,
    max(date) AS last_date,
    (count(*) FILTER (is_in_streak))::INT AS current_streak,
    min(date) FILTER (is_in_streak) AS streak_start,
    current_streak >= 3 AS alert
FROM marked
GROUP BY student_id
