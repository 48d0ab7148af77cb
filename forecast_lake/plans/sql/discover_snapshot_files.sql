SELECT run_id, file_name,
    split_part(file_name, '-', 1) AS basetime,
    split_part(file_name, '-', 2) AS validtime,
    split_part(split_part(file_name, '-', 3), '.', 1) AS element,
    regexp_replace(element, '_point', '') AS measure,
    coalesce(strlen(body), 0) AS byte_count
FROM snapshot_files
WHERE ends_with(file_name, '.geojson')
