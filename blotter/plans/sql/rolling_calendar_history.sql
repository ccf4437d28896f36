WITH events AS (FROM ({{incident_days}}) WHERE COLUMNS(*) IS NOT NULL)
SELECT part AS primary_type, day AS crime_date, grp AS district, daily_count,
       round(avg(daily_count) OVER (PARTITION BY part, grp ORDER BY day ROWS 6 PRECEDING), 2) AS rolling_avg_7d
FROM ({{calendar_grid}})
