SELECT at_date, count(*) AS row_count, count(DISTINCT file_id) AS shard_count
FROM shard_temperature
GROUP BY at_date
HAVING row_count > 1
