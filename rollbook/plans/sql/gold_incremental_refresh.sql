FROM {{class_daily_performance after landing students attendance assessments}}
