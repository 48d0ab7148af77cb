-- uses: survivors
SELECT point_id, lon, lat, survivor_id AS original_id
FROM store_points JOIN survivors USING (point_id)
WHERE survivor_id < point_id
