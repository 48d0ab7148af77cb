SELECT a.point_id, b.point_id AS neighbour_id
FROM store_points a JOIN store_points b
    ON a.point_id <> b.point_id AND abs(a.lon - b.lon) <= 0.1 AND abs(a.lat - b.lat) <= 0.1
