-- uses: mesh_facts
SELECT at_date, 'hottest' AS kind,
    (row_number() OVER (PARTITION BY at_date ORDER BY max_temp DESC, point_id))::INT AS rank_no,
    point_id, lon, lat, max_temp AS temperature
FROM mesh_facts WHERE max_temp IS NOT NULL QUALIFY rank_no <= 10
UNION ALL
SELECT at_date, 'coldest',
    (row_number() OVER (PARTITION BY at_date ORDER BY min_temp, point_id))::INT AS rank_no,
    point_id, lon, lat, min_temp
FROM mesh_facts WHERE min_temp IS NOT NULL QUALIFY rank_no <= 10
