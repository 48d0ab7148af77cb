WITH RECURSIVE links AS (
    SELECT DISTINCT a.point_id, b.point_id AS other
    FROM shard_points a JOIN shard_points b USING (lon, lat)
), reached AS (
    FROM links
    UNION
    SELECT reached.point_id, links.other FROM reached JOIN links ON links.point_id = reached.other
), members AS (
    SELECT point_id, min(other) AS group_id, count(*) AS id_count FROM reached GROUP BY point_id
), places AS (
    SELECT group_id, count(DISTINCT (lon, lat)) AS place_count
    FROM members JOIN shard_points USING (point_id) GROUP BY group_id
)
SELECT point_id, group_id, id_count, place_count FROM members JOIN places USING (group_id)
