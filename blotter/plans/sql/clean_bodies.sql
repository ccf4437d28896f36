SELECT message_id, text AS cleaned_body FROM ({{cleaning_stages}}) WHERE step_no = 5
