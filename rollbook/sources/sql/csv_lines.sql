-- Every non-empty record of the landed CSV files as a list of fields. Line 1 is the header.
WITH
files AS (
    SELECT 'students' AS feed, * FROM student_files
    UNION ALL
    SELECT 'attendance' AS feed, * FROM attendance_files
),
cut AS (
    SELECT
        feed,
        file_id,
        regexp_extract_all(
            regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'
        ) AS lines
    FROM files
),
numbered AS (
    SELECT feed, file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM cut
)
SELECT
    feed,
    file_id,
    line_no,
    [
        if(field LIKE '"%"', replace(regexp_extract(field, '(?s)^"(.*)"$', 1), '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS fields
FROM numbered
