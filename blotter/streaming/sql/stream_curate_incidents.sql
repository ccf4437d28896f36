SELECT * FROM ({{curate_incidents}})
