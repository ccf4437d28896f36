SELECT column_name, count(*) - count(text) AS missing_rows,
       (count(*) - count(text)) / count(*) * 100 AS missing_pct, max(length(text))::INT AS max_chars
FROM ({{raw_with_nulls}}) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (src_order, id))))
GROUP BY column_name
