WITH revisions AS (
    SELECT id, updated_on, struct_pack(case_number, occurrence_date, primary_type, district, latitude, longitude) AS content
    FROM incident_feed
    WHERE id IS NOT NULL AND updated_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_on ORDER BY delivery_id DESC) = 1
), changes AS (
    FROM revisions QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY updated_on)
)
SELECT id, row_number() OVER timeline::INT AS version_no, updated_on AS valid_from,
       lead(updated_on) OVER timeline AS valid_to, content.*
FROM changes
WINDOW timeline AS (PARTITION BY id ORDER BY updated_on)
