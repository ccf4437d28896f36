SELECT src_order, id, block_key, best.latitude, best.longitude, best.latitude IS NOT NULL AS recovered
FROM ({{typed_rows}})
LEFT JOIN ({{best_block_points}}) best USING (block_key)
WHERE coordinate_fault IS NOT NULL
