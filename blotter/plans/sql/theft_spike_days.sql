WITH events AS (FROM ({{incident_days}}) WHERE part = 'THEFT' AND day IS NOT NULL AND grp IS NOT NULL),
compared AS (
    SELECT *, sum(daily_count) OVER week_before AS total, count(*) OVER week_before AS n_days
    FROM ({{calendar_grid}})
    WINDOW week_before AS (PARTITION BY grp ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT grp AS district, row_number() OVER (PARTITION BY grp ORDER BY 7 * daily_count - total DESC, day)::INT AS spike_rank,
       day AS crime_date, daily_count, total / 7 AS prior_avg_7d
FROM compared
WHERE n_days = 7 AND 7 * daily_count > total
QUALIFY spike_rank <= 5
