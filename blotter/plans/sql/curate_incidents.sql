SELECT *, 'POINT(' || latitude || ' ' || longitude || ')' AS location_wkt
FROM (
    SELECT id, case_number, occurrence_date, primary_type, district,
           (round_even(lat * 1e6, 0)::BIGINT * 0.000001)::DECIMAL(9, 6) AS latitude,
           (round_even(lon * 1e6, 0)::BIGINT * 0.000001)::DECIMAL(9, 6) AS longitude
    FROM ({{first_valid_rows}})
)
