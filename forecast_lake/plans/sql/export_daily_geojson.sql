-- uses: mesh_facts
SELECT at_date, point_id, lon, lat, min_temp, max_temp FROM mesh_facts
