WITH
known AS (SELECT student_id FROM {{dim_students}}),
refused AS (
    SELECT 'attendance' AS feed, attendance_id AS record_key, attendance_date AS date, *
    FROM {{bronze_attendance}} AS bronze
    ANTI JOIN {{fact_attendance}} AS silver USING (attendance_id)
    UNION ALL BY NAME
    SELECT 'assessments' AS feed, assessment_id AS record_key, assessment_date AS date, *
    FROM {{bronze_assessments}} AS bronze
    ANTI JOIN {{fact_assessments}} AS silver USING (assessment_id)
)
SELECT
    feed,
    record_key,
    student_id,
    CASE
        WHEN student_id IS NULL THEN 'null_student'
        WHEN student_id NOT IN (FROM known) THEN 'unknown_student'
        WHEN date IS NULL THEN 'null_date'
        ELSE 'null_score'
    END AS reason,
    _ingested_at,
    _source_file
FROM refused
