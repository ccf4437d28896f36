WITH curated AS ({{curate_incidents}})
SELECT * EXCLUDE (location_wkt), false AS geocoded FROM curated
UNION ALL
SELECT id, case_number, occurrence_date, primary_type, district, best.latitude, best.longitude, true
FROM ({{typed_rows}})
JOIN ({{best_block_points}}) best USING (block_key)
WHERE record_fault IS NULL AND id NOT IN (SELECT id FROM curated)
QUALIFY src_order = min(src_order) OVER (PARTITION BY id)
