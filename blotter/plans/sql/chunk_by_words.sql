WITH split AS (
    SELECT message_id, regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+') AS words FROM ({{mail_texts}})
), pieces AS (
    SELECT message_id, words, unnest(range(1 + ceil(greatest(len(words) - 400, 0) / 350)::INT))::INT AS chunk_index
    FROM split
)
SELECT message_id, chunk_index, len(piece)::INT AS n_words, coalesce(array_to_string(piece, ' '), '') AS chunk_text
FROM (SELECT *, words[chunk_index * 350 + 1:chunk_index * 350 + 400] AS piece FROM pieces)
