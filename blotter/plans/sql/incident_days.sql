SELECT primary_type AS part, occurrence_date::DATE AS day, district AS grp FROM incidents
