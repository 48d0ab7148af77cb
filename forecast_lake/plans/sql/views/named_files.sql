SELECT *,
    file_name[1:14] AS basetime,
    file_name[16:29] AS validtime,
    file_name[16:23] AS valid_date,
    file_name[31:44] AS element,
    CASE
        WHEN NOT regexp_matches(file_name, '^[0-9]{14}-[0-9]{14}-')
            OR least(basetime, validtime) < '0001'
            OR try_strptime(basetime, '%Y%m%d%H%M%S') IS NULL
            OR try_strptime(validtime, '%Y%m%d%H%M%S') IS NULL THEN 'bad_name'
        WHEN file_name[31:] NOT IN ('min_temp_point.geojson', 'max_temp_point.geojson')
            THEN 'unknown_element'
    END AS name_fault
FROM snapshot_files
