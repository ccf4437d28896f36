SELECT * EXCLUDE (location)
FROM incidents
WHERE occurrence_date >= TIMESTAMP '2025-03-01' AND occurrence_date < TIMESTAMP '2025-06-01'
  AND latitude BETWEEN 41.75 AND 41.85 AND longitude BETWEEN -57.76 AND -57.68
