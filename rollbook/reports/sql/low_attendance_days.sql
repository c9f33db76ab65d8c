SELECT class_id, date, attendance_rate, present_count, absent_count
FROM {{class_daily_performance}}
WHERE attendance_rate < 0.80
ORDER BY attendance_rate, class_id, date
