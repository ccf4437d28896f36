-- Each body as it stands after 0 to 5 cleaning steps.
WITH s0 AS ({{mail_texts}}),
s1 AS (SELECT message_id, {{text_without_quoted_headers}} AS text FROM s0),
s2 AS (SELECT message_id, list_reduce({{disclaimer_patterns}}, lambda t, p: regexp_replace(t, p, ''), text) AS text FROM s1),
s3 AS (SELECT message_id, {{text_without_signature_tail}} AS text FROM s2),
s4 AS (SELECT message_id, {{text_without_signoff}} AS text FROM s3),
s5 AS (SELECT message_id, trim(regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' ') AS text FROM s4)
SELECT 0 AS step_no, * FROM s0 UNION ALL SELECT 1, * FROM s1 UNION ALL SELECT 2, * FROM s2
UNION ALL SELECT 3, * FROM s3 UNION ALL SELECT 4, * FROM s4 UNION ALL SELECT 5, * FROM s5
