WITH
facts (feed, lag_days) AS (
    SELECT 'attendance', (_ingested_at::DATE - attendance_date)::INT FROM {{bronze_attendance}}
    UNION ALL
    SELECT 'assessments', (_ingested_at::DATE - assessment_date)::INT FROM {{bronze_assessments}}
),
placed AS (
    SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY lag_days) AS share_arrived
    FROM facts
    WHERE lag_days IS NOT NULL
)
SELECT feed, lag_days, count(*) AS records, share_arrived FROM placed GROUP BY ALL
