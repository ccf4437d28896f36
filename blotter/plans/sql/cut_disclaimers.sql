WITH RECURSIVE cuts(message_id, tried, kept_text, phrase_no) AS (
    SELECT message_id, 0, text, NULL::INT FROM ({{mail_texts}})
    UNION ALL
    SELECT message_id, tried + 1, regexp_replace(kept_text, pattern, ''),
           if(regexp_matches(kept_text, pattern), tried + 1, phrase_no)
    FROM (SELECT *, ({{disclaimer_patterns}})[tried + 1] AS pattern FROM cuts WHERE tried < 5)
)
SELECT message_id, kept_text, phrase_no FROM cuts WHERE tried = 5
