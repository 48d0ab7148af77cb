-- uses: shard_facts
WITH places AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY lon, lat) AS new_id FROM shard_points
)
SELECT at_date, new_id AS point_id, lon, lat,
    file_id, f.point_id AS old_point_id, min_temp, max_temp
FROM shard_facts f JOIN places USING (file_id, point_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY at_date, lon, lat ORDER BY file_id, f.point_id, min_temp, max_temp)
