-- The rows of the rolling report for the five busiest groups of each part.
SELECT *, dense_rank() OVER (PARTITION BY part ORDER BY total DESC, grp)::INT AS place
FROM (
    SELECT *, sum(daily_count) OVER (PARTITION BY part, grp)::BIGINT AS total
    FROM ({{rolling_grid}})
    WHERE grp IS NOT NULL
)
QUALIFY place <= 5
