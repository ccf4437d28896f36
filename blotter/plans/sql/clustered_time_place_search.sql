SELECT * FROM ({{time_place_search}})
