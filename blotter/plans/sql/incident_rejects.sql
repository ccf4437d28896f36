SELECT src_order, id, coalesce(coordinate_fault, record_fault, 'duplicate') AS reason
FROM ({{typed_rows}})
WHERE src_order NOT IN (SELECT src_order FROM ({{first_valid_rows}}))
