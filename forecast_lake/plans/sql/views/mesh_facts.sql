-- uses: store_facts
SELECT * FROM store_facts JOIN store_points USING (point_id)
