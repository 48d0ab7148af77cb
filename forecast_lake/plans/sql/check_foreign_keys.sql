SELECT date_id, point_id,
    date_id NOT IN (SELECT date_id FROM store_dates) AS missing_date,
    point_id NOT IN (SELECT point_id FROM store_points) AS missing_point
FROM store_temperature
WHERE date_id NOT IN (SELECT date_id FROM store_dates)
    OR point_id NOT IN (SELECT point_id FROM store_points)
