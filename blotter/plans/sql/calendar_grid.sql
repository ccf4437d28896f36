-- A count for every calendar day and group of a table events(part, day, grp) without nulls.
SELECT part, grp, day, coalesce(n, 0) AS daily_count
FROM (
    SELECT part, grp,
           unnest(generate_series((SELECT min(day) FROM events), (SELECT max(day) FROM events), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT part, grp FROM events)
)
LEFT JOIN (SELECT part, grp, day, count(*) AS n FROM events GROUP BY ALL) USING (part, grp, day)
