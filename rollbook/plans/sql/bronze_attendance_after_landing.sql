FROM {{bronze_attendance}} UNION ALL FROM {{ingest_attendance_csv}}
