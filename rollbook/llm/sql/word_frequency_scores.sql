WITH tokens AS MATERIALIZED (
    SELECT doc_id, text_no, crc % 7 = 2 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM (
        -- DuckDB has no CRC-32, so it is computed bit by bit.
        SELECT *, row_number() OVER () AS text_no, xor(4294967295, list_reduce(
            flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)]
                FOR digit IN split(doc_id::VARCHAR, '')]),
            lambda state, next: xor(state >> 1, (xor(state, next) & 1) * 3988292384),
            4294967295)) AS crc
        FROM documents)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen + 1), 0) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY text_no, doc_id, held_out
