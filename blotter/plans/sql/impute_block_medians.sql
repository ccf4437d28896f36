WITH typed AS ({{typed_rows}}),
donors AS (
    SELECT block_key, count(*) AS n, median(lat) AS latitude, median(lon) AS longitude
    FROM typed
    WHERE coordinate_fault IS NULL
    GROUP BY block_key
)
SELECT src_order, block_key, coalesce(n, 0) AS n_donors, donors.latitude, donors.longitude
FROM typed
LEFT JOIN donors USING (block_key)
WHERE coordinate_fault IS NOT NULL
