-- uses: usable_rows
SELECT at_date, lon, lat, element,
    min(value) AS lowest_value, max(value) AS highest_value,
    max(basetime) AS latest_basetime,
    arg_max(value, (basetime, validtime, snapshot_id, pos)) AS latest_value
FROM usable_rows
WHERE value IS NOT NULL
GROUP BY ALL
HAVING highest_value - lowest_value >= 5
