-- uses: store_facts
SELECT point_id, date_trunc('month', at_date)::DATE AS month_start,
    count(*) AS day_count,
    min(min_temp) AS lowest_min, avg(min_temp) AS mean_min,
    max(max_temp) AS highest_max, avg(max_temp) AS mean_max, median(max_temp)::DOUBLE AS median_max,
    count(*) FILTER (min_temp < 0) AS frost_days,
    count(*) FILTER (max_temp >= 30) AS hot_days
FROM store_facts
GROUP BY ALL
