-- uses: survivors
SELECT date_id, coalesce(survivor_id, t.point_id) AS point_id, lon, lat,
    arg_min(min_temp, t.point_id) AS min_temp,
    arg_min(max_temp, t.point_id) AS max_temp,
    count(*) AS source_facts
FROM store_temperature t
LEFT JOIN survivors s ON s.point_id = t.point_id
LEFT JOIN store_points p ON p.point_id = survivor_id
GROUP BY 1, 2, 3, 4
