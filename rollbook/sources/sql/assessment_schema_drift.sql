SELECT
    name AS field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    name IN (
        'assessment_id', 'student_id', 'subject', 'score', 'max_score', 'assessment_date',
        'created_at'
    ) AS is_required,
    count(*) AS records,
    count(DISTINCT file_id) AS files,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM {{json_values}}
WHERE name IS NOT NULL
GROUP BY ALL
