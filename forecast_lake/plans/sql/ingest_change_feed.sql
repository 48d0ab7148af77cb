-- uses: last_arrivals, sound_facts
SELECT at_date, lon, lat,
    if(point_id IS NULL, 'insert', 'update') AS action,
    min_temp AS old_min,
    max_temp AS old_max,
    if(min_snapshot_id IS NULL, min_temp, min_value) AS new_min,
    if(max_snapshot_id IS NULL, max_temp, max_value) AS new_max
FROM last_arrivals LEFT JOIN sound_facts USING (valid_date, lon, lat)
WHERE point_id IS NULL OR new_min IS DISTINCT FROM old_min OR new_max IS DISTINCT FROM old_max
