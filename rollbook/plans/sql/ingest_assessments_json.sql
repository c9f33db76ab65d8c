SELECT
    records.* EXCLUDE (file_id, problem),
    received_at AS _ingested_at,
    split_part(file_path, '/', -1) AS _source_file
FROM {{read_assessment_json}} AS records
JOIN assessment_files USING (file_id)
ANTI JOIN assessment_feed USING (assessment_id)
WHERE problem IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY assessment_id
    ORDER BY
        received_at, file_id, created_at DESC,
        student_id, subject, score, max_score, assessment_date
)
