WITH
roster AS (FROM {{roster_per_load}}),
steps AS (
    SELECT ingested_at AS newer_load, lag(ingested_at) OVER (ORDER BY ingested_at) AS older_load
    FROM (SELECT DISTINCT ingested_at FROM roster)
    QUALIFY older_load IS NOT NULL
),
older AS (FROM roster JOIN steps ON ingested_at = older_load),
newer AS (FROM roster JOIN steps ON ingested_at = newer_load)
SELECT
    student_id,
    newer_load AS ingested_at,
    CASE
        WHEN older.student_id IS NULL THEN 'added'
        WHEN newer.student_id IS NULL THEN 'removed'
        WHEN
            older.student_name IS DISTINCT FROM newer.student_name
            OR older.class_id IS DISTINCT FROM newer.class_id
            OR older.grade_level IS DISTINCT FROM newer.grade_level
            OR older.enrollment_status IS DISTINCT FROM newer.enrollment_status
            THEN 'changed'
    END AS change_type,
    older.class_id AS old_class_id,
    newer.class_id AS new_class_id,
    older.enrollment_status AS old_status,
    newer.enrollment_status AS new_status
FROM older
FULL JOIN newer USING (student_id, newer_load)
WHERE change_type IS NOT NULL
