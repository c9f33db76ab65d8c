-- One row per key of each record, with its value read as text, as a number and as a timestamp.
WITH numbered AS (
    SELECT
        * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM {{json_documents}}
    WHERE problem IS NULL OR problem = 'missing_columns'
)
SELECT
    file_id,
    received_at,
    problem IS NULL AS accepted,
    record_no,
    member.key AS name,
    member.type AS kind,
    if(kind IN ('VARCHAR', 'BIGINT', 'UBIGINT'), json_extract_string(member.value, '$'), NULL)
        AS text,
    CASE
        WHEN kind = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(member.value AS DOUBLE)) AS INT)
        WHEN text SIMILAR TO '-?[0-9]+' THEN TRY_CAST(text AS INT)
    END AS number,
    if(
        text SIMILAR TO '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
            AND text NOT LIKE '0000%',
        TRY_CAST(text AS TIMESTAMP),
        NULL
    ) AS moment
FROM numbered
LEFT JOIN json_each(record) AS member ON true
