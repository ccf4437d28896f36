SELECT id, count(*) AS n_rows,
       count(DISTINCT [case_number, date, primary_type, district, latitude, longitude]) AS n_versions,
       min(src_order) AS first_src_order, max(src_order) AS last_src_order
FROM incident_rows
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
