-- uses: checked_feed
SELECT DISTINCT snapshot_id, pos, fetched_at, basetime, validtime, element, lon, lat,
    left(validtime, 8) AS valid_date,
    try_strptime(left(validtime, 8), '%Y%m%d')::DATE AS at_date,
    try_cast(split_part(value, '.', 1) AS INT) AS value
FROM checked_feed
WHERE reason IS NULL
