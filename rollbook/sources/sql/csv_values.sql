-- One row per field of the accepted CSV files, read as text, as a number and as a timestamp.
WITH
lines AS (FROM {{csv_lines}}),
fields AS (
    SELECT feed, file_id, record.line_no, unnest(head.fields) AS name, unnest(record.fields) AS raw
    FROM lines AS record
    JOIN lines AS head USING (feed, file_id)
    JOIN {{landing_csv_check}} AS checked USING (feed, file_id)
    WHERE accepted AND head.line_no = 1 AND record.line_no > 1
)
SELECT
    feed,
    file_id,
    line_no,
    name,
    -- The words that mean "no value".
    if(
        raw IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ),
        NULL,
        raw
    ) AS text,
    if(text SIMILAR TO '-?[0-9]+', TRY_CAST(text AS INT), NULL) AS number,
    if(
        text SIMILAR TO '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
            AND text NOT LIKE '0000%',
        TRY_CAST(text AS TIMESTAMP),
        NULL
    ) AS moment
FROM fields
