WITH
earlier AS (FROM {{class_daily_performance}}),
later AS (FROM {{class_daily_performance after landing students attendance assessments}}),
unchanged AS (FROM earlier INTERSECT FROM later)
SELECT
    class_id,
    date,
    CASE
        WHEN earlier.total_students IS NULL THEN 'added'
        WHEN later.total_students IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    earlier.total_students AS old_total_students,
    later.total_students AS new_total_students,
    earlier.attendance_rate AS old_attendance_rate,
    later.attendance_rate AS new_attendance_rate,
    earlier.avg_score AS old_avg_score,
    later.avg_score AS new_avg_score
FROM (FROM earlier EXCEPT FROM unchanged) AS earlier
FULL JOIN (FROM later EXCEPT FROM unchanged) AS later USING (class_id, date)
