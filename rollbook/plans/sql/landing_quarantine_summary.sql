WITH
files AS (
    SELECT 'students' AS feed, * FROM student_files
    UNION ALL
    SELECT 'attendance', * FROM attendance_files
    UNION ALL
    SELECT 'assessments', * FROM assessment_files
),
verdicts AS (
    SELECT feed, 'file' AS unit, file_id, if(accepted, NULL, 'missing_columns') AS problem
    FROM {{landing_csv_check}}
    UNION ALL
    SELECT 'assessments', 'file', file_id, problem FROM {{landing_json_check}}
    UNION ALL
    SELECT 'students', 'record', file_id, problem FROM {{read_student_csv}}
    UNION ALL
    SELECT 'attendance', 'record', file_id, problem FROM {{read_attendance_csv}}
    UNION ALL
    SELECT 'assessments', 'record', file_id, problem FROM {{read_assessment_json}}
)
SELECT
    feed,
    unit,
    problem,
    count(*) AS refused,
    count(DISTINCT split_part(file_path, '/', -1)) AS source_files,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM verdicts
JOIN files USING (feed, file_id)
WHERE problem IS NOT NULL
GROUP BY ALL
