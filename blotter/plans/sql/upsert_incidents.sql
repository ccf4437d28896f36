WITH latest AS ({{latest_feed_versions}})
SELECT * EXCLUDE (delivery_id, updated_on),
       CASE WHEN id NOT IN (SELECT id FROM incidents) THEN 'inserted'
            WHEN id IN (SELECT id FROM ({{feed_change_audit}})) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM latest
UNION ALL
SELECT * EXCLUDE (location), 'unchanged' FROM incidents WHERE id NOT IN (SELECT id FROM latest)
