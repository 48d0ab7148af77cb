-- uses: usable_rows
SELECT at_date, dense_rank() OVER (ORDER BY lon, lat) AS point_id, lon, lat,
    max(value) FILTER (element = 'min_temp_point') AS min_temp,
    max(value) FILTER (element = 'max_temp_point') AS max_temp
FROM (
    SELECT * FROM usable_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY at_date, lon, lat, element
        ORDER BY basetime DESC, validtime DESC, snapshot_id DESC, pos DESC)
)
GROUP BY at_date, lon, lat
