SELECT occurrence_date::DATE AS crime_date, primary_type, district, count(*) AS daily_count
FROM incidents
GROUP BY ALL
