-- uses: usable_rows
WITH ranked AS (
    SELECT *,
        row_number() OVER (cell ORDER BY snapshot_id DESC, pos DESC) AS by_arrival,
        row_number() OVER (cell ORDER BY basetime DESC, validtime DESC, snapshot_id DESC, pos DESC)
            AS by_issue
    FROM usable_rows
    WINDOW cell AS (PARTITION BY at_date, lon, lat, element)
)
SELECT at_date, lon, lat, element,
    kept.basetime AS kept_basetime, kept.value AS kept_value,
    newest.basetime AS newest_basetime, newest.value AS newest_value,
    kept.value IS DISTINCT FROM newest.value AS differs
FROM ranked kept JOIN ranked newest USING (at_date, lon, lat, element)
WHERE kept.by_arrival = 1 AND newest.by_issue = 1 AND kept.basetime < newest.basetime
