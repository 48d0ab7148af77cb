-- uses: usable_rows
SELECT low.snapshot_id AS min_snapshot_id, low.pos AS min_pos,
    high.snapshot_id AS max_snapshot_id, high.pos AS max_pos,
    basetime, at_date, lon, lat, low.value AS min_temp, high.value AS max_temp
FROM usable_rows low JOIN usable_rows high USING (basetime, at_date, lon, lat)
WHERE low.element = 'min_temp_point' AND high.element = 'max_temp_point' AND low.value > high.value
    AND abs(epoch_us(low.fetched_at) - epoch_us(high.fetched_at)) <= 24 * 3600 * 1e6
