SELECT part AS primary_type, day + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - day - 1)::INT AS gap_days
FROM (
    SELECT *, lead(day) OVER (PARTITION BY part ORDER BY day) AS next_day
    FROM (SELECT DISTINCT part, day FROM ({{incident_days}}) WHERE part IS NOT NULL AND day IS NOT NULL)
)
WHERE next_day > day + 1
