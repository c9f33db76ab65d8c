FROM {{student_performance_summary}} ORDER BY student_id LIMIT 20
