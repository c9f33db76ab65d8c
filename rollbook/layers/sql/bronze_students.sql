SELECT * RENAME (ingested_at AS _ingested_at, source_file AS _source_file)
FROM {{roster_per_load}}
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY student_id)
