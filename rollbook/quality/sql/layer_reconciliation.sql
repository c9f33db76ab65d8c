WITH counts (feed, feed_rows, keyed_rows, bronze_rows, silver_rows) AS (
    SELECT
        'students', count(*), count(student_id), count(DISTINCT student_id),
        (SELECT count(*) FROM {{dim_students}})
    FROM student_feed
    UNION ALL
    SELECT
        'attendance', count(*), count(attendance_id), count(DISTINCT attendance_id),
        (SELECT count(*) FROM {{fact_attendance}})
    FROM attendance_feed
    UNION ALL
    SELECT
        'assessments', count(*), count(assessment_id), count(DISTINCT assessment_id),
        (SELECT count(*) FROM {{fact_assessments}})
    FROM assessment_feed
)
SELECT
    feed,
    feed_rows,
    feed_rows - keyed_rows AS null_keys,
    keyed_rows - bronze_rows AS superseded,
    bronze_rows,
    bronze_rows - silver_rows AS quarantined,
    silver_rows
FROM counts
