WITH RECURSIVE spelled AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY text_no) AS size
    FROM (
        SELECT DISTINCT text_no, unnest([array_to_string(words[i : i + 3], ' ')
            FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM spelled WHERE len(words) > 0)
), links AS MATERIALIZED (
    SELECT a.text_no AS here, b.text_no AS there
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.text_no, b.text_no, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT text_no, doc_id FROM spelled
    UNION
    SELECT there, doc_id FROM reached JOIN links ON text_no = here
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM spelled
JOIN (SELECT text_no, min(doc_id) AS component_id FROM reached GROUP BY text_no) USING (text_no)
LEFT JOIN (SELECT DISTINCT text_no, size FROM shingles) USING (text_no)
