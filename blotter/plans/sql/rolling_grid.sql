-- The rolling report of each part of a table events(part, day, grp), which the including query defines.
WITH recent AS (
    SELECT *, max(day) OVER (PARTITION BY part) AS anchor FROM events QUALIFY day >= anchor - 36
), grid AS (
    SELECT days.part, days.anchor, days.day, grps.grp, count(recent.grp) AS daily_count
    FROM (SELECT DISTINCT part, anchor, day FROM recent) days
    JOIN (SELECT DISTINCT part, grp FROM recent) grps ON grps.part = days.part
    LEFT JOIN recent ON recent.part = days.part AND recent.day = days.day AND recent.grp = grps.grp
    GROUP BY ALL
)
SELECT part, day, grp, daily_count,
       round(avg(daily_count) OVER (PARTITION BY part, grp ORDER BY day ROWS 6 PRECEDING), 2) AS rolling_avg_7d
FROM grid
QUALIFY day > anchor - 30
