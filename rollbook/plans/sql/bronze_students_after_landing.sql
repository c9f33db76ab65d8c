FROM {{ingest_students_csv}}
