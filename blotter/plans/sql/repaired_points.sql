-- Each id's finding and its point after repair: coordinate_repair_run without the hexagon ids.
WITH firsts AS (
    SELECT id, src_order, district, block_key, coordinate_fault IS NULL AS usable,
           CASE WHEN usable THEN (round_even(lat * 1e6, 0)::BIGINT * 0.000001)::DECIMAL(9, 6) END AS own_latitude,
           CASE WHEN usable THEN (round_even(lon * 1e6, 0)::BIGINT * 0.000001)::DECIMAL(9, 6) END AS own_longitude
    FROM ({{typed_rows}})
    WHERE record_fault IS NULL
    QUALIFY src_order = min(src_order) OVER (PARTITION BY id)
), best AS (
    {{best_block_points}}
), found AS (
    SELECT *, id IN (WITH points AS (SELECT id, own_latitude::DOUBLE AS y, own_longitude::DOUBLE AS x FROM firsts)
                     SELECT id FROM ({{containing_districts}})) AS ok
    FROM firsts
), best_in_city AS (
    SELECT * FROM best
    WHERE block_key IN (WITH points AS (SELECT block_key AS id, latitude::DOUBLE AS y, longitude::DOUBLE AS x FROM best)
                        SELECT id FROM ({{containing_districts}}))
)
SELECT id, src_order, district,
       CASE WHEN ok THEN 'ok' WHEN usable THEN 'outside_city' ELSE 'unusable' END AS finding,
       NOT ok AND best_in_city.latitude IS NOT NULL AS repaired,
       if(ok, own_latitude, best_in_city.latitude) AS latitude,
       if(ok, own_longitude, best_in_city.longitude) AS longitude
FROM found LEFT JOIN best_in_city USING (block_key)
