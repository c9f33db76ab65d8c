SELECT
    class_id,
    date,
    (
        round(10000 * sum(present_count) OVER short / sum(students_with_attendance) OVER short)
        / 10000
    )::DECIMAL(5, 4) AS rate_7d,
    (
        round(10000 * sum(present_count) OVER long / sum(students_with_attendance) OVER long)
        / 10000
    )::DECIMAL(5, 4) AS rate_28d,
    (count(*) OVER long)::INT AS days_28d
FROM {{class_daily_performance}}
WHERE students_with_attendance > 0
WINDOW
    short AS (PARTITION BY class_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
    long AS (PARTITION BY class_id ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)
