WITH
marked AS (FROM {{student_days}}),
register AS (SELECT class_id, date, count(*) AS classmates_marked FROM marked GROUP BY ALL),
spans AS (SELECT student_id, min(date) AS first_day, max(date) AS last_day FROM marked GROUP BY ALL)
SELECT student_id, date AS attendance_date, class_id, classmates_marked
FROM {{dim_students}} AS students
JOIN spans USING (student_id)
JOIN register USING (class_id)
ANTI JOIN marked USING (student_id, date)
WHERE is_active AND date BETWEEN first_day AND last_day
