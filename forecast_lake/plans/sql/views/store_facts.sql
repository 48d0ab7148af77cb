-- uses: store_days
SELECT at_date, point_id, min_temp, max_temp FROM store_temperature JOIN store_days USING (date_id)
