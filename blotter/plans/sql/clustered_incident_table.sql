SELECT date_trunc('month', occurrence_date)::DATE AS month_start, count(*) AS n_incidents,
       min(occurrence_date) AS first_time, max(occurrence_date) AS last_time,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM incidents
GROUP BY ALL
