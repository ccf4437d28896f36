WITH thefts AS (FROM ({{placed_incidents}}) WHERE primary_type = 'THEFT' AND occurrence_date IS NOT NULL),
forerunners AS (
    SELECT a.id, b.id AS previous_id, (epoch_us(a.occurrence_date) - epoch_us(b.occurrence_date)) // 1000000 AS seconds_since
    FROM thefts a
    JOIN thefts b ON b.occurrence_date < a.occurrence_date AND b.occurrence_date >= a.occurrence_date - INTERVAL 168 HOUR
    WHERE {{metres_from_a_to_b}} <= 200
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.occurrence_date DESC, b.id) = 1
)
SELECT id, previous_id, seconds_since FROM thefts LEFT JOIN forerunners USING (id)
