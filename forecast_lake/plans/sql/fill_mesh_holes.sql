-- uses: mesh_facts, neighbours
WITH RECURSIVE around AS (
    SELECT h.at_date, h.point_id, neighbour_id, n.max_temp AS stored
    FROM mesh_facts h
    LEFT JOIN neighbours USING (point_id)
    LEFT JOIN mesh_facts n ON n.at_date = h.at_date AND n.point_id = neighbour_id
    WHERE h.max_temp IS NULL
), holes AS (
    SELECT DISTINCT 0 AS step, at_date, point_id, NULL::INT AS fill_round, NULL::DOUBLE AS value
    FROM around
    UNION ALL
    SELECT h.step + 1, h.at_date, h.point_id,
        coalesce(h.fill_round, if(count(coalesce(stored, n.value)) > 0, h.step + 1, NULL)),
        coalesce(h.value, avg(coalesce(stored, n.value)))
    FROM holes h
    JOIN around USING (at_date, point_id)
    LEFT JOIN holes n ON n.at_date = h.at_date AND n.point_id = neighbour_id
    WHERE h.step < 10
    GROUP BY h.step, h.at_date, h.point_id, h.fill_round, h.value
)
SELECT at_date, point_id, fill_round, round(value, 9) AS filled_max FROM holes WHERE step = 10
