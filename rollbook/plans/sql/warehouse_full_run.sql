WITH sizes (layer, table_name, row_count, rows_before) AS (
    SELECT 'bronze', 'students', count(*), (SELECT count(*) FROM {{bronze_students}})
    FROM {{bronze_students after landing students}}
    UNION ALL
    SELECT 'bronze', 'attendance', count(*), (SELECT count(*) FROM {{bronze_attendance}})
    FROM {{bronze_attendance after landing attendance}}
    UNION ALL
    SELECT 'bronze', 'assessments', count(*), (SELECT count(*) FROM {{bronze_assessments}})
    FROM {{bronze_assessments after landing assessments}}
    UNION ALL
    SELECT 'silver', 'dim_students', count(*), NULL
    FROM {{dim_students after landing students}}
    UNION ALL
    SELECT 'silver', 'fact_attendance', count(*), NULL
    FROM {{fact_attendance after landing students attendance}}
    UNION ALL
    SELECT 'silver', 'fact_assessments', count(*), NULL
    FROM {{fact_assessments after landing students assessments}}
    UNION ALL
    SELECT 'gold', 'class_daily_performance', count(*), NULL
    FROM {{class_daily_performance after landing students attendance assessments}}
    UNION ALL
    SELECT 'gold', 'student_performance_summary', count(*), NULL
    FROM {{student_performance_summary after landing students attendance assessments}}
)
SELECT
    layer,
    table_name,
    row_count,
    row_count - rows_before AS rows_added,
    (sum(row_count) OVER (PARTITION BY layer))::BIGINT AS layer_rows
FROM sizes
