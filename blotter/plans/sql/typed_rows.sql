-- Every raw row with typed values and the rules that it breaks.
WITH parsed AS (
    SELECT * REPLACE (
               nullif(regexp_replace(district, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), 'nan') AS district),
           upper(trim(block, ' ')) AS block_key,
           CASE WHEN regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(latitude AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(longitude AS DOUBLE) END AS lon,
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN try_cast(date AS TIMESTAMP) END AS occurrence_date
    FROM ({{raw_with_nulls}})
)
SELECT *,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinate'
            WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinate'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range' END AS coordinate_fault,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN date IS NOT NULL AND occurrence_date IS NULL THEN 'bad_date'
            WHEN length(case_number) > 20 OR length(primary_type) > 100 OR length(district) > 10
                THEN 'too_long' END AS record_fault
FROM parsed
