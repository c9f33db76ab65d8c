WITH repeats (feed, record_key, ingested_at, content) AS (
    SELECT
        'students', student_id, ingested_at,
        json_array(student_name, class_id, grade_level, enrollment_status, updated_at)
    FROM student_feed
    QUALIFY count(student_id) OVER (PARTITION BY student_id, ingested_at) > 1
    UNION ALL
    SELECT
        'attendance', attendance_id, ingested_at,
        json_array(student_id, attendance_date, status, created_at)
    FROM attendance_feed
    QUALIFY count(attendance_id) OVER (PARTITION BY attendance_id) > 1
    UNION ALL
    SELECT
        'assessments', assessment_id, ingested_at,
        json_array(student_id, subject, score, max_score, assessment_date, created_at)
    FROM assessment_feed
    QUALIFY count(assessment_id) OVER (PARTITION BY assessment_id) > 1
)
SELECT
    feed,
    record_key,
    count(*) AS copies,
    count(DISTINCT ingested_at) AS loads,
    count(DISTINCT content) AS versions
FROM repeats
GROUP BY ALL
