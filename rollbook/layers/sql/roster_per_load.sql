SELECT *
FROM student_feed
WHERE student_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY student_id, ingested_at
    ORDER BY updated_at DESC, student_name, class_id, grade_level, enrollment_status, source_file
)
