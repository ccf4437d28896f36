WITH events AS (
    SELECT primary_type AS part, occurrence_date::DATE AS day, district AS grp
    FROM ({{upsert_incidents}})
    WHERE primary_type = 'THEFT'
)
SELECT day AS crime_date, grp AS district, daily_count, rolling_avg_7d FROM ({{rolling_grid}})
