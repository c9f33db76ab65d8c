FROM {{bronze_assessments}} UNION ALL FROM {{ingest_assessments_json}}
