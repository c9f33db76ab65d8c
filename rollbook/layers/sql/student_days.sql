SELECT student_id, class_id, attendance_date AS date, bool_or(is_present) AS is_present
FROM {{fact_attendance}}
GROUP BY ALL
