WITH keys AS (
    SELECT 'date_id' AS key_columns, date_id::TEXT AS key FROM store_dates
    UNION ALL SELECT 'valid_date', valid_date FROM store_dates
    UNION ALL SELECT 'point_id', point_id::TEXT FROM store_points
    UNION ALL SELECT 'lon,lat', lon || ' ' || lat FROM store_points
    UNION ALL SELECT 'date_id,point_id', date_id || ' ' || point_id FROM store_temperature
)
SELECT table_name, key_columns,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_rows,
    count(key) FILTER (copies > 1) AS repeated_keys
FROM (
    VALUES ('dates', 'date_id'), ('dates', 'valid_date'), ('points', 'point_id'),
        ('points', 'lon,lat'), ('temperature', 'date_id,point_id')
) declared (table_name, key_columns)
LEFT JOIN (SELECT *, count(*) AS copies FROM keys GROUP BY ALL) USING (key_columns)
GROUP BY ALL
