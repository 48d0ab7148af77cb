-- uses: store_facts
WITH jumps AS (
    SELECT f.*,
        f.min_temp::BIGINT - b.min_temp AS min_in, f.min_temp::BIGINT - a.min_temp AS min_out,
        f.max_temp::BIGINT - b.max_temp AS max_in, f.max_temp::BIGINT - a.max_temp AS max_out
    FROM store_facts f
    LEFT JOIN store_facts b ON b.point_id = f.point_id AND b.at_date = f.at_date - 1
    LEFT JOIN store_facts a ON a.point_id = f.point_id AND a.at_date = f.at_date + 1
)
SELECT at_date, point_id, min_temp, max_temp,
    (min_temp > max_temp) IS TRUE AS inverted,
    (min_in >= 10 AND min_out >= 10 OR min_in <= -10 AND min_out <= -10) IS TRUE AS min_spike,
    (max_in >= 10 AND max_out >= 10 OR max_in <= -10 AND max_out <= -10) IS TRUE AS max_spike
FROM jumps
WHERE inverted OR min_spike OR max_spike
