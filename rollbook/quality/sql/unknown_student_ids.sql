WITH
known AS (SELECT student_id FROM {{dim_students}}),
uses AS (FROM {{bronze_attendance}} UNION ALL BY NAME FROM {{bronze_assessments}}),
strangers AS (
    SELECT
        student_id,
        count(attendance_id) AS attendance_rows,
        count(assessment_id) AS assessment_rows,
        min(_ingested_at) AS first_load,
        max(_ingested_at) AS last_load
    FROM uses
    ANTI JOIN known USING (student_id)
    WHERE student_id IS NOT NULL
    GROUP BY ALL
),
spellings AS (
    SELECT
        student_id,
        translate(trim(student_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS spelling
    FROM (FROM known UNION SELECT student_id FROM strangers)
),
intended AS (
    SELECT spelling, min(student_id) AS likely_student_id
    FROM known
    JOIN spellings USING (student_id)
    GROUP BY ALL
)
SELECT strangers.*, likely_student_id
FROM strangers
JOIN spellings USING (student_id)
LEFT JOIN intended USING (spelling)
