SELECT message_id, {{text_without_signature_tail}} AS kept_text, (length(text) - length(kept_text))::INT AS removed_chars
FROM ({{mail_texts}})
