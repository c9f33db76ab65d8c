WITH loaded AS (
    SELECT
        records.* EXCLUDE (file_id, problem),
        received_at AS _ingested_at,
        split_part(file_path, '/', -1) AS _source_file
    FROM {{read_student_csv}} AS records
    JOIN student_files USING (file_id)
    WHERE problem IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY student_id
        ORDER BY
            received_at DESC, file_id DESC, updated_at DESC,
            student_name, class_id, grade_level, enrollment_status
    )
)
FROM loaded
UNION ALL
FROM {{bronze_students}} AS earlier ANTI JOIN loaded USING (student_id)
