SELECT * EXCLUDE (primary_type)
FROM ({{rolling_report_all_types}})
WHERE primary_type = 'THEFT'
ORDER BY district NULLS FIRST, crime_date DESC
