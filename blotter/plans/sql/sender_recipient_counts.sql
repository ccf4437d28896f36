SELECT sender, lower(address) AS recipient, count(DISTINCT message_id) AS n_messages
FROM (
    SELECT message_id, lower(regexp_extract(from_header, '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+')) AS sender,
           unnest(regexp_extract_all(to_header, '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+')) AS address
    FROM mail_messages
)
WHERE sender != ''
GROUP BY ALL
