WITH levels AS (
    SELECT factor, count(*) AS n, count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS lacking
    FROM ({{raw_with_nulls}}) UNPIVOT INCLUDE NULLS (level FOR factor IN (district, beat, primary_type, place_type))
    GROUP BY factor, level
), expected AS (
    SELECT *, n * sum(lacking) OVER (PARTITION BY factor) / sum(n) OVER (PARTITION BY factor) AS e FROM levels
)
SELECT factor, count(*) AS n_levels,
       sum((lacking - e) ** 2 / nullif(e, 0) + (lacking - e) ** 2 / nullif(n - e, 0)) AS chi_square,
       count(*) - 1 AS degrees_of_freedom, sqrt(chi_square / sum(n)) AS cramers_v
FROM expected
GROUP BY factor
