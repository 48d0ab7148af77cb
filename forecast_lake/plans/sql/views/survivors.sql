WITH RECURSIVE links AS (
    SELECT a.point_id, b.point_id AS other
    FROM store_points a JOIN store_points b
        ON abs(a.lon - b.lon) <= 1e-6 AND abs(a.lat - b.lat) <= 1e-6
), reached AS (
    FROM links
    UNION
    SELECT reached.point_id, links.other FROM reached JOIN links ON links.point_id = reached.other
)
SELECT point_id, min(other) AS survivor_id FROM reached GROUP BY point_id
