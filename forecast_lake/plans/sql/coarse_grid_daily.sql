-- uses: mesh_facts
SELECT at_date, floor(lon * 2) / 2 AS cell_lon, floor(lat * 2) / 2 AS cell_lat,
    count(*) AS point_count,
    min(min_temp) AS lowest_min, avg(min_temp) AS mean_min,
    max(max_temp) AS highest_max, avg(max_temp) AS mean_max
FROM mesh_facts
GROUP BY ALL
