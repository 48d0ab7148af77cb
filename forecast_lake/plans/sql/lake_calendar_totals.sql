-- uses: lake
SELECT period,
    count(*) AS fact_count, count(DISTINCT point_id) AS point_count,
    min(min_temp) AS lowest_min, avg(min_temp) AS mean_min,
    max(max_temp) AS highest_max, avg(max_temp) AS mean_max
FROM (
    SELECT *,
        unnest([at_date::TEXT, left(at_date::TEXT, 7), left(at_date::TEXT, 4), 'all']) AS period
    FROM lake
)
GROUP BY period
