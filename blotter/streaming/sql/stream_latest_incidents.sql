SELECT * FROM ({{latest_feed_versions}})
