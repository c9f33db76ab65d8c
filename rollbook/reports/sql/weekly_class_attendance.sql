SELECT
    class_id,
    date - (isodow(date) - 1)::INT AS week_start,
    sum(present_count)::BIGINT AS total_present,
    sum(absent_count)::BIGINT AS total_absent,
    (round(sum(attendance_rate * 100) / count(*)) / 100)::DECIMAL(5, 2) AS avg_attendance_rate
FROM {{class_daily_performance}}
GROUP BY ALL
ORDER BY ALL
