SELECT id,
       if(backfilled, latitude, location.latitude) AS location_latitude,
       if(backfilled, longitude, location.longitude) AS location_longitude,
       if(backfilled, 4326, location.srid) AS srid,
       backfilled
FROM (
    SELECT *, (location IS NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) IS TRUE AS backfilled
    FROM incidents
)
