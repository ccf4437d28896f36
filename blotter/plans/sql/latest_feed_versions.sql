SELECT id, case_number, occurrence_date, primary_type, district, latitude, longitude, delivery_id, updated_on
FROM incident_feed
WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST, delivery_id DESC) = 1
