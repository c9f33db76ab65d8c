WITH
files AS (
    SELECT 'students' AS feed, file_id, received_at::DATE AS run_date FROM student_files
    UNION ALL
    SELECT 'attendance', file_id, received_at::DATE FROM attendance_files
    UNION ALL
    SELECT 'assessments', file_id, received_at::DATE FROM assessment_files
),
verdicts AS (
    SELECT feed, file_id, accepted FROM {{landing_csv_check}}
    UNION ALL
    SELECT 'assessments', file_id, accepted FROM {{landing_json_check}}
),
records AS (
    SELECT 'students' AS feed, file_id, student_id AS id, problem FROM {{read_student_csv}}
    UNION ALL
    SELECT 'attendance', file_id, attendance_id, problem FROM {{read_attendance_csv}}
    UNION ALL
    SELECT 'assessments', file_id, assessment_id, problem FROM {{read_assessment_json}}
),
earlier AS (
    SELECT 'students' AS feed, student_id AS id FROM {{bronze_students}}
    UNION ALL
    SELECT 'attendance', attendance_id FROM {{bronze_attendance}}
    UNION ALL
    SELECT 'assessments', assessment_id FROM {{bronze_assessments}}
),
added AS (
    SELECT feed, id, min(run_date) AS first_day
    FROM records
    JOIN files USING (feed, file_id)
    ANTI JOIN earlier USING (feed, id)
    WHERE problem IS NULL
    GROUP BY ALL
),
runs AS (
    SELECT
        feed,
        run_date,
        count(DISTINCT file_id) AS files_received,
        count(DISTINCT file_id) FILTER (NOT accepted) AS files_rejected,
        count(records.file_id) AS records_read,
        count(problem) AS records_quarantined
    FROM files
    JOIN verdicts USING (feed, file_id)
    LEFT JOIN records USING (feed, file_id)
    GROUP BY ALL
)
SELECT
    *,
    (SELECT count(*) FROM added WHERE added.feed = runs.feed AND first_day = run_date)
        AS rows_added,
    (SELECT count(*) FROM added WHERE added.feed = runs.feed AND first_day <= run_date)
        + (SELECT count(*) FROM earlier WHERE earlier.feed = runs.feed) AS table_rows
FROM runs
