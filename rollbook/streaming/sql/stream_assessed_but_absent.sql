SELECT
    assessment_id,
    results.student_id,
    results.class_id,
    assessment_date,
    count(attendance_id) AS marks,
    if(count(attendance_id) > 0, 'absent', 'unmarked') AS finding
FROM {{fact_assessments}} AS results
LEFT JOIN {{fact_attendance}} AS marked
    ON marked.student_id = results.student_id AND attendance_date = assessment_date
GROUP BY ALL
HAVING count(*) FILTER (is_present) = 0
