SELECT * FROM ({{typed_rows}})
WHERE coordinate_fault IS NULL AND record_fault IS NULL
QUALIFY src_order = min(src_order) OVER (PARTITION BY id)
