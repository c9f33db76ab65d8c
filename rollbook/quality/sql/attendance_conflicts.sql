SELECT
    student_id,
    attendance_date,
    class_id,
    count(*) AS marks,
    count(*) FILTER (is_present) AS present_marks,
    count(DISTINCT is_present) = 2 AS contradictory,
    min(attendance_id) AS first_id,
    max(attendance_id) AS last_id
FROM {{fact_attendance}}
GROUP BY ALL
HAVING marks > 1
