WITH versions AS (
    SELECT 'cleaned' AS part, * FROM ({{first_valid_rows}})
    UNION ALL
    SELECT 'original', * FROM ({{typed_rows}})
    WHERE record_fault IS NULL
    QUALIFY src_order = min(src_order) OVER (PARTITION BY id)
), events AS (
    SELECT part, occurrence_date::DATE AS day, district AS grp FROM versions WHERE primary_type = 'THEFT'
), reports AS (
    SELECT * FROM ({{rolling_grid}}) WHERE grp IS NOT NULL
)
SELECT day AS crime_date, grp AS district, o.daily_count AS original_count, o.rolling_avg_7d AS original_avg,
       c.daily_count AS cleaned_count, c.rolling_avg_7d AS cleaned_avg
FROM (FROM reports WHERE part = 'original') o
FULL JOIN (FROM reports WHERE part = 'cleaned') c USING (day, grp)
