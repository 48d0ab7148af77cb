SELECT date_trunc('hour', fetched_at) AS window_start, element,
    count(*) AS row_count,
    count(*) FILTER (coalesce(value, '') = '') AS blank_values,
    count(*) FILTER (
        regexp_full_match(basetime, '[0-9]{14}') AND basetime >= '0001'
        AND try_strptime(basetime, '%Y%m%d%H%M%S') < fetched_at - INTERVAL 6 HOURS) AS late_rows
FROM forecast_feed
GROUP BY ALL
