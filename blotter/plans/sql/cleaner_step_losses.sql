SELECT step_no, ['quoted_headers', 'disclaimer', 'signature_tail', 'signoff', 'white_space'][step_no] AS step_name,
       count(*) FILTER (text != earlier) AS messages_changed,
       sum(length(earlier) - length(text))::BIGINT AS chars_removed,
       count(*) FILTER (length(earlier) >= 10 AND length(text) < 10) AS messages_made_short
FROM (SELECT *, lag(text) OVER (PARTITION BY message_id ORDER BY step_no) AS earlier FROM ({{cleaning_stages}}))
WHERE step_no > 0
GROUP BY step_no
