-- uses: lake
SELECT at_date, point_id,
    year(at_date)::INT AS year, month(at_date)::INT AS month, day(at_date)::INT AS day,
    min_temp, max_temp
FROM lake
WHERE at_date BETWEEN DATE '2023-12-28' AND DATE '2024-01-08'
