SELECT * RENAME (ingested_at AS _ingested_at, source_file AS _source_file)
FROM attendance_feed
WHERE attendance_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY attendance_id
    ORDER BY ingested_at, created_at DESC, student_id, attendance_date, status, source_file
)
