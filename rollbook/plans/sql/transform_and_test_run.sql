WITH checks (layer, table_name, row_count, warning_rows) AS (
    SELECT
        'silver', 'dim_students', count(*),
        count(*) FILTER (grade_level < 1 OR class_id NOT SIMILAR TO 'CLASS-[0-9]{2,}')
    FROM {{dim_students}}
    UNION ALL
    SELECT
        'silver', 'fact_attendance', count(*), count(*) FILTER (status NOT IN ('PRESENT', 'ABSENT'))
    FROM {{fact_attendance}}
    UNION ALL
    SELECT
        'silver', 'fact_assessments', count(*),
        count(*) FILTER (score < 0 OR score > max_score OR max_score < 1)
    FROM {{fact_assessments}}
    UNION ALL
    SELECT
        'gold', 'class_daily_performance', count(*),
        count(*) FILTER (avg_score < 0 OR avg_score > 100)
    FROM {{class_daily_performance}}
    UNION ALL
    SELECT
        'gold', 'student_performance_summary', count(*),
        count(*) FILTER (avg_score < 0 OR avg_score > 100)
    FROM {{student_performance_summary}}
)
SELECT layer, table_name, row_count, 0::BIGINT AS key_errors, warning_rows FROM checks
