WITH events AS (
    SELECT primary_type AS part, occurrence_date::DATE AS day, block_key AS grp
    FROM ({{first_valid_rows}})
    WHERE primary_type = 'THEFT' AND block_key IS NOT NULL
)
SELECT day AS crime_date, grp AS block_key, daily_count, rolling_avg_7d FROM ({{rolling_grid}})
