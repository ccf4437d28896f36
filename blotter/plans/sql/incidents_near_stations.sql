SELECT a.district, count(b.id) AS n_incidents, count(*) FILTER (b.primary_type = 'THEFT') AS n_thefts
FROM (SELECT district, station_latitude AS latitude, station_longitude AS longitude FROM district_shapes) a
LEFT JOIN ({{placed_incidents}}) b ON {{metres_from_a_to_b}} <= 1000
GROUP BY a.district
