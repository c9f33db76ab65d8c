SELECT
    student_id,
    coalesce(student_name, 'UNKNOWN') AS student_name,
    coalesce(class_id, 'UNKNOWN') AS class_id,
    coalesce(grade_level, 0) AS grade_level,
    coalesce(enrollment_status, 'UNKNOWN') AS enrollment_status,
    enrollment_status IS NOT DISTINCT FROM 'ACTIVE' AS is_active,
    updated_at
FROM {{bronze_students}}
