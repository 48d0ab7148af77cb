-- uses: store_facts
SELECT point_id, at_date + 1 AS gap_start,
    lead(at_date) OVER (PARTITION BY point_id ORDER BY at_date) - 1 AS gap_end,
    (gap_end - gap_start + 1)::INT AS gap_days
FROM store_facts
WHERE min_temp IS NOT NULL OR max_temp IS NOT NULL
QUALIFY gap_days > 0
