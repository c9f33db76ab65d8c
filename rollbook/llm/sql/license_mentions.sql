WITH spelled AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words,
        [i FOR i IN range(len(words)) IF words[i + 1 : i + 2] = ['apache', 'license']] AS apache,
        [i FOR i IN range(len(words)) IF words[i + 1 : i + 3] = ['general', 'public', 'license']] AS gpl,
        [i FOR i IN range(len(words)) IF words[i + 1 : i + 2] = ['mit', 'license']] AS mit
    FROM spelled
)
SELECT doc_id, n_words, len(apache || gpl || mit) AS n_base,
    list_min(apache || gpl || mit) AS first_word, list_max(apache || gpl || mit) AS last_word,
    concat_ws(',', if(len(apache) > 0, 'apache', NULL), if(len(gpl) > 0, 'gpl', NULL),
        if(len(mit) > 0, 'mit', NULL)) AS base_labels
FROM places
