WITH
roster AS (FROM {{roster_per_load}}),
active AS (FROM roster WHERE enrollment_status = 'ACTIVE'),
stayed AS (SELECT student_id FROM active WHERE ingested_at = (SELECT max(ingested_at) FROM roster)),
missed AS (
    SELECT student_id, count_if(NOT is_present) / count(*) AS share
    FROM {{fact_attendance}}
    WHERE attendance_date < DATE '2025-02-24'
    GROUP BY student_id
)
SELECT student_id, student_id NOT IN (FROM stayed) AS withdrew, coalesce(share, 0) AS baseline
FROM active
LEFT JOIN missed USING (student_id)
WHERE ingested_at = (SELECT max(ingested_at) FROM roster WHERE ingested_at < DATE '2025-02-24')
