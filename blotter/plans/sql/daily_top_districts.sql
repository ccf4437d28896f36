WITH events AS (FROM ({{incident_days}}) WHERE part = 'THEFT' AND day IS NOT NULL AND grp IS NOT NULL),
totals AS (
    SELECT day, grp, sum(daily_count) OVER (PARTITION BY grp ORDER BY day ROWS 29 PRECEDING)::BIGINT AS thefts_30d
    FROM ({{calendar_grid}})
)
SELECT day AS as_of_date, row_number() OVER (PARTITION BY day ORDER BY thefts_30d DESC, grp)::INT AS district_rank,
       grp AS district, thefts_30d
FROM totals
WHERE thefts_30d > 0
QUALIFY district_rank <= 5
