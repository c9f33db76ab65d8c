WITH
required (table_name, column_name) AS (
    SELECT
        'bronze_students', unnest(['student_name', 'class_id', 'grade_level', 'enrollment_status'])
    UNION ALL
    SELECT 'bronze_attendance', unnest(['attendance_date', 'status'])
    UNION ALL
    SELECT 'bronze_assessments', unnest(['subject', 'score', 'max_score', 'assessment_date'])
),
bronze (table_name, id, content) AS (
    SELECT 'bronze_students', student_id, to_json(kept) FROM {{bronze_students}} AS kept
    UNION ALL
    SELECT 'bronze_attendance', attendance_id, to_json(kept) FROM {{bronze_attendance}} AS kept
    UNION ALL
    SELECT 'bronze_assessments', assessment_id, to_json(kept) FROM {{bronze_assessments}} AS kept
)
SELECT
    table_name,
    column_name,
    count(id) AS row_count,
    count(id) FILTER (json_extract_string(content, column_name) IS NULL) AS null_count,
    min(id) FILTER (json_extract_string(content, column_name) IS NULL) AS first_key
FROM required
LEFT JOIN bronze USING (table_name)
GROUP BY ALL
