-- uses: mesh_facts, neighbours
WITH RECURSIVE hot AS (
    FROM mesh_facts WHERE max_temp >= 30
), touches AS (
    SELECT a.at_date, a.point_id, neighbour_id
    FROM hot a
    JOIN neighbours USING (point_id)
    JOIN hot b ON b.at_date = a.at_date AND b.point_id = neighbour_id
), reached AS (
    SELECT at_date, point_id, point_id AS source
    FROM hot ANTI JOIN (FROM touches WHERE neighbour_id < point_id) USING (at_date, point_id)
    UNION
    SELECT at_date, neighbour_id, source FROM reached JOIN touches USING (at_date, point_id)
    WHERE neighbour_id > source
)
SELECT at_date, region_id, count(*) AS point_count, max(max_temp) AS peak_temp,
    min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north
FROM hot
JOIN (SELECT at_date, point_id, min(source) AS region_id FROM reached GROUP BY ALL)
    USING (at_date, point_id)
GROUP BY ALL
