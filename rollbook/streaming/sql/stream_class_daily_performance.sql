FROM {{class_daily_performance}}
