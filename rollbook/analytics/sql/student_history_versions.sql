WITH starts AS (
    SELECT *, json_array(student_name, class_id, grade_level, enrollment_status) AS details
    FROM {{roster_per_load}}
    QUALIFY
        details IS DISTINCT FROM lag(details) OVER (PARTITION BY student_id ORDER BY ingested_at)
)
SELECT
    student_id,
    (row_number() OVER in_time)::INT AS version_no,
    student_name,
    class_id,
    grade_level,
    enrollment_status,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY student_id ORDER BY ingested_at)
