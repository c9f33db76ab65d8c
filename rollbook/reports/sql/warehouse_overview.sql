WITH
keyed (table_name, first_by, then_by, row_key) AS (
    SELECT 'bronze_students', student_id, '', student_id FROM {{bronze_students}}
    UNION ALL
    SELECT 'bronze_attendance', attendance_id, '', attendance_id FROM {{bronze_attendance}}
    UNION ALL
    SELECT 'bronze_assessments', assessment_id, '', assessment_id FROM {{bronze_assessments}}
    UNION ALL
    SELECT 'dim_students', student_id, '', student_id FROM {{dim_students}}
    UNION ALL
    SELECT 'fact_attendance', attendance_id, '', attendance_id FROM {{fact_attendance}}
    UNION ALL
    SELECT 'fact_assessments', assessment_id, '', assessment_id FROM {{fact_assessments}}
    UNION ALL
    SELECT 'class_daily_performance', class_id, date::VARCHAR, class_id || '|' || date
    FROM {{class_daily_performance}}
    UNION ALL
    SELECT 'student_performance_summary', class_id, student_id, student_id
    FROM {{student_performance_summary}}
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY table_name ORDER BY first_by, then_by) AS place,
        count(*) OVER (PARTITION BY table_name) AS size
    FROM keyed
),
shown (table_name, shown_rows) AS (
    VALUES
        ('bronze_students', 3), ('bronze_attendance', 3), ('bronze_assessments', 3),
        ('dim_students', 3), ('fact_attendance', 3), ('fact_assessments', 3),
        ('class_daily_performance', 10), ('student_performance_summary', 10)
)
SELECT table_name, coalesce(place, 0)::INT AS row_no, row_key, coalesce(size, 0) AS row_count
FROM shown
LEFT JOIN numbered USING (table_name)
WHERE row_no <= shown_rows
