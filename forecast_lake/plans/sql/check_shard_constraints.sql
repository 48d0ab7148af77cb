-- uses: shard_facts
WITH repeats AS (
    SELECT file_id, count(DISTINCT (min_temp, max_temp)) AS versions
    FROM shard_temperature WHERE at_date IS NOT NULL
    GROUP BY file_id, at_date, point_id HAVING count(*) > 1
), strays AS (
    SELECT file_id FROM shard_temperature ANTI JOIN shard_points USING (file_id, point_id)
)
SELECT file_id,
    count(*) AS row_count,
    count(*) - count(at_date) AS null_dates,
    count(at_date) - (SELECT count(*) FROM shard_facts WHERE file_id = s.file_id) AS bad_dates,
    (SELECT count(*) FROM strays WHERE file_id = s.file_id) AS unknown_points,
    (SELECT count(*) FROM repeats WHERE file_id = s.file_id) AS repeated_keys,
    (SELECT count(*) FROM repeats WHERE file_id = s.file_id AND versions > 1) AS conflicting_keys
FROM shard_temperature s
GROUP BY file_id
