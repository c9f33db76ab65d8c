FROM {{student_performance_summary after landing students attendance assessments}}
