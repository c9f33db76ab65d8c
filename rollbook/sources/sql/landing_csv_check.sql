WITH
files AS (
    SELECT
        'students' AS feed,
        ['student_id', 'student_name', 'class_id', 'grade_level', 'enrollment_status', 'updated_at']
            AS required,
        *
    FROM student_files
    UNION ALL
    SELECT
        'attendance', ['attendance_id', 'student_id', 'attendance_date', 'status', 'created_at'], *
    FROM attendance_files
),
contents AS (
    SELECT feed, file_id, arg_min(fields, line_no) AS header, count(*) - 1 AS records
    FROM {{csv_lines}}
    GROUP BY ALL
),
checked AS (
    SELECT
        *,
        list_sort([name FOR name IN required IF NOT list_contains(coalesce(header, []), name)])
            AS missing
    FROM files
    LEFT JOIN contents USING (feed, file_id)
)
SELECT
    feed,
    file_id,
    split_part(file_path, '/', -1) AS source_file,
    len(missing) = 0 AS accepted,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    if(accepted, records, 0) AS record_count
FROM checked
