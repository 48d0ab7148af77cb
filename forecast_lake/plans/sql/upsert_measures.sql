-- uses: last_arrivals, sound_facts
SELECT valid_date, lon, lat,
    if(min_snapshot_id IS NULL, min_temp, min_value) AS min_temp,
    if(max_snapshot_id IS NULL, max_temp, max_value) AS max_temp
FROM sound_facts FULL JOIN last_arrivals USING (valid_date, lon, lat)
