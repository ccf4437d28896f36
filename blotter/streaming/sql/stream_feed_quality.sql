SELECT received_at::DATE AS received_date,
       count(DISTINCT delivery_id) AS n_deliveries,
       count(*) - n_deliveries AS n_repeats,
       count(DISTINCT delivery_id) FILTER (latitude IS NULL OR longitude IS NULL) AS n_missing_coordinates,
       n_missing_coordinates / n_deliveries * 100 AS missing_pct,
       count(DISTINCT delivery_id) FILTER (received_at::DATE - occurrence_date::DATE > 36) AS n_too_old
FROM incident_feed
GROUP BY 1
