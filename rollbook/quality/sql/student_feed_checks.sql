WITH flagged AS (
    SELECT
        *,
        coalesce(student_id NOT SIMILAR TO 'S-[0-9]{4}', true) AS bad_id,
        coalesce(class_id NOT SIMILAR TO 'CLASS-[0-9]{2,}', true) AS bad_class,
        grade_level IS NULL OR grade_level < 1 AS bad_grade
    FROM student_feed
)
SELECT
    ingested_at,
    count(*) AS records,
    count(*) - count(student_id) AS null_ids,
    count(*) FILTER (bad_id) AS bad_ids,
    count(*) FILTER (bad_class) AS bad_classes,
    count(*) FILTER (bad_grade) AS bad_grades,
    count(*) FILTER (NOT bad_id AND NOT bad_class AND NOT bad_grade) AS clean_records
FROM flagged
GROUP BY ALL
