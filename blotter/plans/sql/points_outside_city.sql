SELECT id, latitude, longitude,
       id IN (WITH points AS (SELECT id, longitude::DOUBLE AS y, latitude::DOUBLE AS x FROM incidents)
              SELECT id FROM ({{containing_districts}})) AS fits_if_swapped
FROM incidents
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND id IN (SELECT id FROM ({{district_boundary_check}}) WHERE located_district IS NULL)
