FROM {{class_daily_performance}} WHERE class_id = 'CLASS-01' ORDER BY ALL
