-- uses: lake
SELECT (row_number() OVER (ORDER BY at_date, point_id))::INT AS row_no, * FROM lake
QUALIFY row_no <= 10
