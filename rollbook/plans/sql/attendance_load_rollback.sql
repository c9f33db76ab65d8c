WITH
bronze AS (FROM {{bronze_attendance}}),
undone AS (
    SELECT _ingested_at FROM bronze GROUP BY ALL ORDER BY count(*) DESC, _ingested_at LIMIT 1
),
remaining AS (
    SELECT * RENAME (ingested_at AS _ingested_at, source_file AS _source_file)
    FROM attendance_feed
    WHERE ingested_at <> (FROM undone)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY attendance_id
        ORDER BY ingested_at, created_at DESC, student_id, attendance_date, status, source_file
    )
)
SELECT
    bronze.attendance_id,
    if(remaining.attendance_id IS NULL, 'deleted', 'refilled') AS action,
    remaining.* EXCLUDE (attendance_id)
FROM bronze
LEFT JOIN remaining ON bronze.attendance_id = remaining.attendance_id
WHERE bronze._ingested_at = (FROM undone)
