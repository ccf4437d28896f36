SELECT row_number() OVER (ORDER BY id NULLS LAST, src_order) AS row_no, src_order, id, case_number, date, primary_type
FROM incident_rows
QUALIFY row_no <= 100000
