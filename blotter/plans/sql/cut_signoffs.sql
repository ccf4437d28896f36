SELECT message_id, kept_text,
       list_filter({{signoff_phrases}}, lambda p: starts_with(lower(text[length(kept_text) + 1:]), lower(p)))[1] AS signoff
FROM (SELECT *, {{text_without_signoff}} AS kept_text FROM ({{mail_texts}}))
