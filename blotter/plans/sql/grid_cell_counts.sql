SELECT cell_row, cell_col,
       (cell_row * 0.005 + 0.0025)::DECIMAL(9, 6) AS centre_latitude,
       (cell_col * 0.005 + 0.0025)::DECIMAL(9, 6) AS centre_longitude,
       count(*) AS n_incidents, count(*) FILTER (primary_type = 'THEFT') AS n_thefts
FROM (
    SELECT floor(latitude * 200)::INT AS cell_row, floor(longitude * 200)::INT AS cell_col, primary_type
    FROM incidents
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
GROUP BY cell_row, cell_col
