WITH latest AS (
    SELECT *, count(DISTINCT ingested_at) OVER (PARTITION BY attendance_id) AS deliveries
    FROM attendance_feed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY attendance_id
        ORDER BY ingested_at DESC, created_at DESC, student_id, attendance_date, status, source_file
    )
)
SELECT
    latest.*,
    latest.student_id IS DISTINCT FROM kept.student_id
        OR latest.attendance_date IS DISTINCT FROM kept.attendance_date
        OR latest.status IS DISTINCT FROM kept.status AS corrected
FROM latest
JOIN {{bronze_attendance}} AS kept USING (attendance_id)
