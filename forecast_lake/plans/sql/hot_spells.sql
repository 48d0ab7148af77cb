-- uses: store_facts
WITH hot AS (
    FROM store_facts WHERE max_temp >= 30
), starts AS (
    SELECT point_id, at_date FROM hot EXCEPT SELECT point_id, at_date + 1 FROM hot
)
SELECT hot.point_id, starts.at_date AS spell_start, max(hot.at_date) AS spell_end,
    count(*)::INT AS spell_days, max(max_temp) AS peak_temp,
    first(hot.at_date ORDER BY max_temp DESC, hot.at_date) AS peak_date
FROM hot ASOF JOIN starts ON hot.point_id = starts.point_id AND hot.at_date >= starts.at_date
GROUP BY hot.point_id, starts.at_date
HAVING count(*) >= 3
