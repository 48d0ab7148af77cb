-- uses: store_facts
WITH gaps AS (
    SELECT point_id, measure, at_date AS before_date, value::DOUBLE AS before,
        lead(at_date) OVER series AS after_date, lead(value) OVER series AS after
    FROM store_facts UNPIVOT (value FOR measure IN (min_temp, max_temp))
    WINDOW series AS (PARTITION BY point_id, measure ORDER BY at_date)
)
SELECT point_id, measure, before_date + step::INT AS at_date, before_date, after_date,
    round(before + (after - before) * step / (after_date - before_date), 9) AS estimate
FROM (SELECT *, unnest(range(1, after_date - before_date)) AS step FROM gaps)
