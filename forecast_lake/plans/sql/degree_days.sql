-- uses: store_facts
SELECT *, sum(heating) OVER so_far AS heating_to_date, sum(cooling) OVER so_far AS cooling_to_date
FROM (
    SELECT at_date, point_id,
        greatest(18 - (min_temp::DOUBLE + max_temp) / 2, 0) AS heating,
        greatest((min_temp::DOUBLE + max_temp) / 2 - 18, 0) AS cooling
    FROM store_facts
    WHERE min_temp IS NOT NULL AND max_temp IS NOT NULL
)
WINDOW so_far AS (PARTITION BY point_id, year(at_date) ORDER BY at_date)
