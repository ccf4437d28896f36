SELECT message_id, coalesce(body, '') AS text FROM mail_messages
