WITH events AS ({{incident_days}})
SELECT part AS primary_type, day AS crime_date, grp AS district, daily_count, rolling_avg_7d FROM ({{rolling_grid}})
