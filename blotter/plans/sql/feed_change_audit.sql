SELECT id, change.name AS column_name, delivery_id
FROM (
    SELECT id, delivery_id, unnest([
        {'name': 'case_number', 'differs': f.case_number IS DISTINCT FROM s.case_number},
        {'name': 'occurrence_date', 'differs': f.occurrence_date IS DISTINCT FROM s.occurrence_date},
        {'name': 'primary_type', 'differs': f.primary_type IS DISTINCT FROM s.primary_type},
        {'name': 'district', 'differs': f.district IS DISTINCT FROM s.district},
        {'name': 'latitude', 'differs': f.latitude IS DISTINCT FROM s.latitude},
        {'name': 'longitude', 'differs': f.longitude IS DISTINCT FROM s.longitude}
    ]) AS change
    FROM ({{latest_feed_versions}}) f JOIN incidents s USING (id)
)
WHERE change.differs
