WITH
marked AS (
    SELECT class_id, date, present_count, students_with_attendance AS students
    FROM {{class_daily_performance}}
    WHERE students_with_attendance > 0
),
earlier AS (FROM marked WHERE date < DATE '2025-02-24'),
rates AS (SELECT class_id, sum(present_count) / sum(students) AS own_rate FROM earlier GROUP BY ALL)
SELECT
    class_id,
    date,
    students,
    present_count / students AS actual_rate,
    coalesce(own_rate, (SELECT sum(present_count) / sum(students) FROM earlier)) AS baseline
FROM marked
LEFT JOIN rates USING (class_id)
WHERE date >= DATE '2025-02-24' AND EXISTS (FROM earlier)
