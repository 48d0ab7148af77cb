-- uses: store_facts, neighbours
SELECT f.at_date, f.point_id, f.max_temp,
    count(n.max_temp) AS neighbour_count, median(n.max_temp)::DOUBLE AS neighbour_median
FROM store_facts f
JOIN neighbours USING (point_id)
JOIN store_facts n ON n.at_date = f.at_date AND n.point_id = neighbour_id
GROUP BY f.at_date, f.point_id, f.max_temp
HAVING neighbour_count >= 3 AND abs(f.max_temp - neighbour_median) >= 8
