-- uses: usable_rows
SELECT at_date, lon, lat,
    max(value) FILTER (element = 'min_temp_point') AS min_temp,
    max(value) FILTER (element = 'max_temp_point') AS max_temp,
    max(basetime) FILTER (element = 'min_temp_point') AS min_basetime,
    max(basetime) FILTER (element = 'max_temp_point') AS max_basetime,
    bool_or(fetched_at < TIMESTAMP '2024-08-01') AS backfilled
FROM (
    SELECT * FROM usable_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY at_date, lon, lat, element
        ORDER BY basetime DESC, validtime DESC, snapshot_id DESC, pos DESC)
)
GROUP BY ALL
