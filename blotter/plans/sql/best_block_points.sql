SELECT upper(trim(p.block, ' ')) AS block_key, p.latitude, p.longitude
FROM block_points p
WHERE p.block NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')
  AND p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (
    PARTITION BY upper(trim(p.block, ' ')) ORDER BY p.score DESC NULLS LAST, p.latitude, p.longitude
) = 1
