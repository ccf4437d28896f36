WITH events AS ({{incident_days}})
SELECT part AS primary_type, place AS district_rank, grp AS district, total AS district_total,
       arg_max(rolling_avg_7d, day) AS latest_avg, max(rolling_avg_7d) AS peak_avg
FROM ({{ranked_grid}})
GROUP BY ALL
