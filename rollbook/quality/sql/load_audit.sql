WITH
records (feed, id, ingested_at, source_file) AS (
    SELECT 'students', student_id, ingested_at, source_file FROM student_feed
    UNION ALL
    SELECT 'attendance', attendance_id, ingested_at, source_file FROM attendance_feed
    UNION ALL
    SELECT 'assessments', assessment_id, ingested_at, source_file FROM assessment_feed
),
dated AS (SELECT *, min(ingested_at) OVER (PARTITION BY feed, id) AS first_load FROM records),
loads AS (
    SELECT
        feed,
        ingested_at,
        count(DISTINCT source_file) AS files,
        count(*) AS records_processed,
        count(*) - count(id) AS null_keys,
        count(DISTINCT id) FILTER (ingested_at = first_load) AS rows_added
    FROM dated
    GROUP BY ALL
)
SELECT *, (sum(rows_added) OVER (PARTITION BY feed ORDER BY ingested_at))::BIGINT AS table_rows
FROM loads
