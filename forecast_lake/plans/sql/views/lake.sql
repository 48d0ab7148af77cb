-- uses: shard_facts
SELECT at_date, point_id, min_temp, max_temp
FROM shard_facts
QUALIFY 1 = row_number() OVER (PARTITION BY at_date, point_id ORDER BY file_id, min_temp, max_temp)
