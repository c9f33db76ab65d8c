SELECT
    records.* EXCLUDE (file_id, problem),
    received_at AS _ingested_at,
    split_part(file_path, '/', -1) AS _source_file
FROM {{read_attendance_csv}} AS records
JOIN attendance_files USING (file_id)
ANTI JOIN attendance_feed USING (attendance_id)
WHERE problem IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY attendance_id
    ORDER BY received_at, file_id, created_at DESC, student_id, attendance_date, status
)
