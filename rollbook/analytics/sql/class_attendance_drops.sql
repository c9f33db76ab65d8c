WITH
centred AS (
    SELECT
        *,
        (median(attendance_rate::DOUBLE) OVER (PARTITION BY class_id))::DECIMAL(5, 4) AS median_rate
    FROM {{class_daily_performance}}
    WHERE students_with_attendance > 0
)
SELECT
    class_id,
    date,
    attendance_rate,
    absent_count,
    median_rate,
    (median(abs(attendance_rate - median_rate)::DOUBLE) OVER (PARTITION BY class_id))::DECIMAL(5, 4)
        AS usual_deviation
FROM centred
QUALIFY median_rate - attendance_rate > 3 * usual_deviation
