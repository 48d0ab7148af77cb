-- uses: store_days, mesh_facts
WITH calendar AS (
    SELECT unnest(generate_series(min(at_date), max(at_date), INTERVAL 1 DAY))::DATE AS at_date
    FROM store_days
)
SELECT at_date,
    count(min_temp) FILTER (max_temp IS NOT NULL) AS both_count,
    count(min_temp) FILTER (max_temp IS NULL) AS min_only,
    count(max_temp) FILTER (min_temp IS NULL) AS max_only,
    count(point_id) FILTER (min_temp IS NULL AND max_temp IS NULL) AS neither_count,
    (SELECT count(*) FROM store_points) - count(point_id) AS absent_count
FROM calendar LEFT JOIN mesh_facts USING (at_date)
GROUP BY at_date
