SELECT valid_date, lon, lat, date_id, point_id, min_temp, max_temp
FROM store_temperature JOIN store_dates USING (date_id) JOIN store_points USING (point_id)
