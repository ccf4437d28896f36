SELECT *, missing_rows / nullif(total_rows, 0) * 100 AS missing_pct
FROM (
    SELECT unnest(['latitude', 'longitude']) AS column_name, count(*) AS total_rows,
           unnest([count(*) - count(latitude), count(*) - count(longitude)]) AS missing_rows
    FROM ({{raw_with_nulls}})
)
