-- Every landed JSON document with its envelope, its records and the verdict on it.
WITH
parsed AS (SELECT *, if(json_valid(file_text), file_text, NULL)::JSON AS doc FROM assessment_files),
opened AS (
    SELECT
        *,
        CASE
            WHEN json_type(doc) = 'ARRAY' THEN 'array'
            WHEN list_contains(json_keys(doc), 'data') THEN 'data'
            WHEN list_contains(json_keys(doc), 'assessments') THEN 'assessments'
            WHEN json_type(doc) = 'OBJECT' THEN 'single'
        END AS envelope,
        CASE envelope
            WHEN 'array' THEN doc
            WHEN 'single' THEN json_array(doc)
            ELSE json_extract(doc, '$.' || envelope)
        END AS content,
        json_extract(content, '$[*]') AS records
    FROM parsed
),
checked AS (
    SELECT
        *,
        flatten([json_keys(record) FOR record IN records]) AS present,
        [
            name
            FOR name IN [
                'assessment_id', 'student_id', 'subject', 'score', 'max_score', 'assessment_date',
                'created_at'
            ]
            IF NOT list_contains(present, name)
        ] AS missing,
        [record FOR record IN records IF json_type(record) <> 'OBJECT'] AS strays
    FROM opened
)
SELECT
    file_id,
    received_at,
    envelope,
    records,
    missing,
    CASE
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(content) IS DISTINCT FROM 'ARRAY' OR len(strays) > 0 THEN 'not_records'
        WHEN len(missing) > 0 THEN 'missing_columns'
    END AS problem
FROM checked
