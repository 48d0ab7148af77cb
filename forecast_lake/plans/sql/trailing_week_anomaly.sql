-- uses: store_facts
SELECT at_date, point_id, max_temp,
    count(max_temp) OVER week AS window_days,
    avg(max_temp) OVER week AS window_mean,
    max_temp - window_mean AS anomaly
FROM store_facts
WINDOW week AS (
    PARTITION BY point_id ORDER BY at_date
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
