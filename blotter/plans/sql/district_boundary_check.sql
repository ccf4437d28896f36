WITH points AS (SELECT id, latitude::DOUBLE AS y, longitude::DOUBLE AS x FROM incidents)
SELECT id, district AS recorded_district, located_district, district = located_district AS agrees
FROM incidents
LEFT JOIN ({{containing_districts}}) USING (id)
