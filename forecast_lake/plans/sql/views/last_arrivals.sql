-- uses: usable_rows
SELECT valid_date, at_date, lon, lat,
    max(value) FILTER (element = 'min_temp_point') AS min_value,
    max(value) FILTER (element = 'max_temp_point') AS max_value,
    max(snapshot_id) FILTER (element = 'min_temp_point') AS min_snapshot_id,
    max(snapshot_id) FILTER (element = 'max_temp_point') AS max_snapshot_id
FROM (
    SELECT * FROM usable_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY at_date, lon, lat, element ORDER BY snapshot_id DESC, pos DESC)
)
GROUP BY ALL
