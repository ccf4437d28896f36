-- The district that contains each row of a table points(id, y, x), by testing it against every edge.
WITH edges AS (
    SELECT district, a.latitude AS ay, a.longitude AS ax, b.latitude AS by_, b.longitude AS bx
    FROM (SELECT district, unnest(boundary) AS a, unnest(boundary[2:] || [boundary[1]]) AS b FROM district_shapes)
)
SELECT id, min(district) AS located_district
FROM (
    SELECT id, district
    FROM points JOIN edges ON y BETWEEN least(ay, by_) AND greatest(ay, by_)
    GROUP BY ALL
    HAVING count(*) FILTER ((ay > y) != (by_ > y) AND x < ax + (bx - ax) * (y - ay) / (by_ - ay)) & 1 = 1
        OR bool_or((bx - ax) * (y - ay) = (by_ - ay) * (x - ax) AND x BETWEEN least(ax, bx) AND greatest(ax, bx))
)
GROUP BY id
