WITH events AS ({{incident_days}})
SELECT day AS crime_date, grp AS district, daily_count, rolling_avg_7d, total AS district_total, place AS district_rank
FROM ({{ranked_grid}})
WHERE part = 'THEFT'
