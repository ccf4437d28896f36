-- Raw rows with the markers for a missing value made null.
SELECT src_order, id,
       CASE WHEN COLUMNS(* EXCLUDE (src_order, id)) NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')
            THEN COLUMNS(* EXCLUDE (src_order, id)) END
FROM incident_rows
