WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (is_present) OVER in_time AS present_so_far,
        lead(date) OVER in_time AS next_date
    FROM {{student_days}}
    WINDOW in_time AS (PARTITION BY student_id ORDER BY date)
)
SELECT
    student_id,
    min(date) AS start_date,
    max(date) AS end_date,
    class_id,
    count(*)::INT AS absent_days,
    last(next_date ORDER BY date) AS return_date
FROM numbered
WHERE NOT is_present
GROUP BY student_id, class_id, present_so_far
HAVING absent_days >= 3
