SELECT
    * REPLACE (printf('%.1f%%', 100 * attendance_pct::DOUBLE) AS attendance_pct)
FROM (SELECT * RENAME (attendance_rate AS attendance_pct) FROM {{online_class_performance}})
ORDER BY date DESC
