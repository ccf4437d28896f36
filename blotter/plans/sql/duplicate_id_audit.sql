SELECT total_rows, distinct_ids, total_rows - distinct_ids AS duplicate_rows
FROM (SELECT count(*) AS total_rows, count(DISTINCT [id]) AS distinct_ids FROM incident_rows)
