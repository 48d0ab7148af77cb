-- uses: lake, store_facts
SELECT at_date, point_id,
    if(s.point_id IS NULL, l.min_temp, s.min_temp) AS min_temp,
    if(s.point_id IS NULL, l.max_temp, s.max_temp) AS max_temp,
    CASE
        WHEN l.point_id IS NULL THEN 'inserted'
        WHEN s.point_id IS NULL THEN 'kept'
        WHEN l.min_temp IS DISTINCT FROM s.min_temp OR l.max_temp IS DISTINCT FROM s.max_temp
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM lake l FULL JOIN store_facts s USING (at_date, point_id)
