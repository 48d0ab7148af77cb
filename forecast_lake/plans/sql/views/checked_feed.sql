SELECT *,
    CASE
        WHEN NOT regexp_full_match(basetime || '-' || validtime, '[0-9]{14}-[0-9]{14}')
            OR least(basetime, validtime) < '0001'
            OR try_strptime(basetime, '%Y%m%d%H%M%S') IS NULL
            OR try_strptime(validtime, '%Y%m%d%H%M%S') IS NULL THEN 'bad_time'
        WHEN element NOT IN ('min_temp_point', 'max_temp_point') THEN 'unknown_element'
        WHEN lon IS NULL OR lat IS NULL THEN 'no_place'
        WHEN NOT regexp_full_match(value, '(-?[0-9]{1,9}([.]0+)?)?') THEN 'bad_value'
    END AS reason
FROM forecast_feed
