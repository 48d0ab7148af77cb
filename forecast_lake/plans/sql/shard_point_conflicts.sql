SELECT point_id, lon, lat,
    count(*) OVER (PARTITION BY point_id) AS places_of_id,
    count(*) OVER (PARTITION BY lon, lat) AS ids_of_place,
    min(file_id) AS first_file_id,
    count(DISTINCT file_id) AS shard_count
FROM shard_points
GROUP BY point_id, lon, lat
QUALIFY places_of_id > 1 OR ids_of_place > 1
