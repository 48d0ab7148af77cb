-- uses: shard_facts
WITH versions AS (
    SELECT *, dense_rank() OVER (PARTITION BY at_date, point_id ORDER BY file_id) AS preference
    FROM shard_facts
    QUALIFY 1 = row_number() OVER (
        PARTITION BY at_date, point_id, file_id ORDER BY min_temp, max_temp)
)
SELECT at_date, point_id,
    a.file_id AS kept_file_id, a.min_temp AS kept_min, a.max_temp AS kept_max,
    b.file_id AS other_file_id, b.min_temp AS other_min, b.max_temp AS other_max
FROM versions a JOIN versions b USING (at_date, point_id)
WHERE a.preference = 1 AND b.preference = 2
    AND (kept_min IS DISTINCT FROM other_min OR kept_max IS DISTINCT FROM other_max)
