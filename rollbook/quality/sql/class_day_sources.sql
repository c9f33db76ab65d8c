WITH facts AS (
    SELECT 'attendance' AS feed, class_id, marks.attendance_date AS date, _ingested_at, _source_file
    FROM {{fact_attendance}} AS marks
    JOIN {{bronze_attendance}} AS bronze USING (attendance_id)
    UNION ALL
    SELECT 'assessments', class_id, results.assessment_date, _ingested_at, _source_file
    FROM {{fact_assessments}} AS results
    JOIN {{bronze_assessments}} AS bronze USING (assessment_id)
)
SELECT *, count(*) AS records FROM facts GROUP BY ALL
