WITH parsed AS (
    SELECT lower(regexp_extract(from_header, '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+')) AS sender,
           regexp_extract(date_header, '^(?:[A-Za-z]+, *)?(\d\d? \w{3} \d{4} \d\d:\d\d:\d\d) ([+-])(\d\d)(\d\d)',
                          ['time', 'sign', 'hours', 'minutes']) AS sent
    FROM mail_messages
), events AS (
    SELECT 0 AS part, sender AS grp,
           (try_strptime(sent.time, '%d %b %Y %H:%M:%S')
            - to_hours(try_cast(sent.sign || sent.hours AS INT))
            - to_minutes(try_cast(sent.sign || sent.minutes AS INT)))::DATE AS day
    FROM parsed
    WHERE sender != ''
)
SELECT day AS mail_date, grp AS sender, daily_count, rolling_avg_7d FROM ({{ranked_grid}})
