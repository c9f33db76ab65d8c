SELECT
    file_id,
    max(text) FILTER (name = 'attendance_id') AS attendance_id,
    max(text) FILTER (name = 'student_id') AS student_id,
    max(moment::DATE) FILTER (name = 'attendance_date') AS attendance_date,
    max(text) FILTER (name = 'status') AS status,
    max(moment) FILTER (name = 'created_at') AS created_at,
    CASE
        WHEN attendance_id IS NULL THEN 'null_key'
        WHEN bool_or(name = 'attendance_date' AND text IS NOT NULL AND moment IS NULL)
            THEN 'bad_date'
        WHEN bool_or(name = 'created_at' AND text IS NOT NULL AND moment IS NULL)
            THEN 'bad_timestamp'
    END AS problem
FROM {{csv_values}}
WHERE feed = 'attendance'
GROUP BY file_id, line_no
