SELECT
    attendance_id,
    student_id,
    class_id,
    attendance_date,
    coalesce(status, 'UNKNOWN') AS status,
    status IS NOT DISTINCT FROM 'PRESENT' AS is_present
FROM {{bronze_attendance}} AS marks
JOIN {{dim_students}} AS students USING (student_id)
WHERE attendance_date IS NOT NULL
