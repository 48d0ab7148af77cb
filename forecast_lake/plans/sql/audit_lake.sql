-- uses: lake
SELECT *, row_count = distinct_keys AS keys_unique
FROM (
    SELECT 'points' AS table_name, count(*) AS row_count,
        count(DISTINCT point_id) AS distinct_keys, max(point_id) AS max_point_id
    FROM (SELECT DISTINCT point_id, lon, lat FROM shard_points)
    UNION ALL
    SELECT 'shard_facts', count(*),
        count(DISTINCT (at_date, point_id)) FILTER (at_date IS NOT NULL), max(point_id)
    FROM shard_temperature
    UNION ALL
    SELECT 'temperature', count(*), count(DISTINCT (at_date, point_id)), max(point_id) FROM lake
)
