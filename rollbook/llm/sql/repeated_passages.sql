WITH spelled AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS text_no,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT text_no, len(words) AS n_words, unnest(range(len(words))) AS word_no, unnest(words) AS word
    FROM spelled
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY text_no ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM words
), starts AS (
    SELECT text_no, word_no, word,
        word_no + 35 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS starts_repeat
    FROM passages
), judged AS (
    SELECT *, bool_or(starts_repeat) OVER (
        PARTITION BY text_no ORDER BY word_no ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM starts
), kept AS (
    SELECT text_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS text
    FROM judged WHERE NOT removed GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM spelled LEFT JOIN kept USING (text_no)
