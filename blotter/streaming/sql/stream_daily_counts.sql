SELECT occurrence_date::DATE AS crime_date, primary_type, district, count(*) AS daily_count
FROM ({{latest_feed_versions}})
WHERE occurrence_date IS NOT NULL
GROUP BY ALL
