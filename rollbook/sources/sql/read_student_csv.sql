SELECT
    file_id,
    max(text) FILTER (name = 'student_id') AS student_id,
    max(text) FILTER (name = 'student_name') AS student_name,
    max(text) FILTER (name = 'class_id') AS class_id,
    max(number) FILTER (name = 'grade_level') AS grade_level,
    max(text) FILTER (name = 'enrollment_status') AS enrollment_status,
    max(moment) FILTER (name = 'updated_at') AS updated_at,
    CASE
        WHEN student_id IS NULL THEN 'null_key'
        WHEN bool_or(name = 'grade_level' AND text IS NOT NULL AND number IS NULL) THEN 'bad_number'
        WHEN bool_or(name = 'updated_at' AND text IS NOT NULL AND moment IS NULL)
            THEN 'bad_timestamp'
    END AS problem
FROM {{csv_values}}
WHERE feed = 'students'
GROUP BY file_id, line_no
