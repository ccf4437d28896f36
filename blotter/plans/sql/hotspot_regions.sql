WITH RECURSIVE dense AS (
    SELECT floor(latitude * 500)::INT AS cell_row, floor(longitude * 500)::INT AS cell_col, count(*) AS n_incidents
    FROM incidents
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY 1, 2
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
), reached(cell_row, cell_col, n_incidents, r, c, n) AS (
    SELECT *, * FROM dense
    UNION
    SELECT reached.cell_row, reached.cell_col, reached.n_incidents, dense.*
    FROM reached JOIN dense ON dense.cell_row BETWEEN r - 1 AND r + 1 AND dense.cell_col BETWEEN c - 1 AND c + 1
)
SELECT cell_row, cell_col, n_incidents, min([r, c])[1] AS region_row, min([r, c])[2] AS region_col,
       count(*) AS region_cells, sum(n)::BIGINT AS region_incidents
FROM reached
GROUP BY cell_row, cell_col, n_incidents
