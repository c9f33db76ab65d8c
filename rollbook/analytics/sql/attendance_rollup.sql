WITH marked AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start
    FROM {{student_days}} AS student_days
    JOIN {{dim_students}} AS students USING (student_id, class_id)
)
SELECT
    CASE grouping(grade_level, class_id, month_start)
        WHEN 0 THEN 'month' WHEN 1 THEN 'class' WHEN 3 THEN 'grade' ELSE 'all'
    END AS level,
    grade_level,
    class_id,
    month_start,
    count(DISTINCT student_id) AS students,
    count(*) AS student_days,
    count(*) FILTER (is_present) AS present_days,
    (round(10000 * present_days / count(*)) / 10000)::DECIMAL(5, 4) AS attendance_rate
FROM marked
GROUP BY ROLLUP (grade_level, class_id, month_start)
HAVING count(*) > 0
