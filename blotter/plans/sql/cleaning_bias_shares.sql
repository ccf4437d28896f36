WITH marked AS (
    SELECT district, primary_type, src_order IN (SELECT src_order FROM ({{first_valid_rows}})) AS kept
    FROM ({{typed_rows}})
), levels AS (
    SELECT factor, factor_value, count(*) AS original_rows, count(*) FILTER (kept) AS curated_rows
    FROM marked UNPIVOT INCLUDE NULLS (factor_value FOR factor IN (district, primary_type))
    GROUP BY ALL
)
SELECT *, original_rows / sum(original_rows) OVER (PARTITION BY factor) AS original_share,
       curated_rows / nullif(sum(curated_rows) OVER (PARTITION BY factor), 0) AS curated_share
FROM levels
