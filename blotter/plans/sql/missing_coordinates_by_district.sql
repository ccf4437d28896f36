SELECT *, missing_rows / total_rows * 100 AS missing_pct,
       missing_pct / nullif(sum(missing_rows) OVER () / sum(total_rows) OVER () * 100, 0) AS ratio_to_overall
FROM (
    SELECT district, count(*) AS total_rows, count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS missing_rows
    FROM ({{typed_rows}})
    GROUP BY district
)
