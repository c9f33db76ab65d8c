SELECT
    file_id,
    max(text) FILTER (name = 'assessment_id') AS assessment_id,
    max(text) FILTER (name = 'student_id') AS student_id,
    max(text) FILTER (name = 'subject') AS subject,
    max(number) FILTER (name = 'score') AS score,
    max(number) FILTER (name = 'max_score') AS max_score,
    max(moment::DATE) FILTER (name = 'assessment_date') AS assessment_date,
    max(moment) FILTER (name = 'created_at') AS created_at,
    CASE
        WHEN assessment_id IS NULL THEN 'null_key'
        WHEN score IS NULL OR max_score IS NULL THEN 'bad_number'
        WHEN bool_or(name = 'assessment_date' AND kind <> 'NULL' AND moment IS NULL) THEN 'bad_date'
        WHEN bool_or(name = 'created_at' AND kind <> 'NULL' AND moment IS NULL) THEN 'bad_timestamp'
    END AS problem
FROM {{json_values}}
WHERE accepted
GROUP BY file_id, record_no
