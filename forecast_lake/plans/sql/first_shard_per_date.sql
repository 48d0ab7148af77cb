-- uses: shard_facts
SELECT * FROM shard_facts QUALIFY 1 = rank() OVER (PARTITION BY at_date ORDER BY file_id)
