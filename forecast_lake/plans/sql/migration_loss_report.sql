-- uses: shard_facts
SELECT at_date,
    count(*) AS input_rows,
    count(DISTINCT point_id) AS point_count,
    first_file_id,
    point_count - count(DISTINCT point_id) FILTER (file_id = first_file_id) AS lost_by_whole_days,
    point_count - 1 AS lost_by_single_row
FROM (SELECT *, min(file_id) OVER (PARTITION BY at_date) AS first_file_id FROM shard_facts)
GROUP BY at_date, first_file_id
