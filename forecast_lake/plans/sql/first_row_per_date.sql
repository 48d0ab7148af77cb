-- uses: shard_facts
SELECT * FROM shard_facts
QUALIFY 1 = row_number() OVER (PARTITION BY at_date ORDER BY file_id, point_id, min_temp, max_temp)
