SELECT * RENAME (ingested_at AS _ingested_at, source_file AS _source_file)
FROM assessment_feed
WHERE assessment_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY assessment_id
    ORDER BY
        ingested_at, created_at DESC,
        student_id, subject, score, max_score, assessment_date, source_file
)
