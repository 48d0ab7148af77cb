-- uses: named_files, features
SELECT * EXCLUDE (body),
    CASE
        WHEN name_fault IS NOT NULL THEN name_fault
        WHEN coalesce(body, '') = '' THEN 'empty_body'
        WHEN json_type(try_cast(body AS JSON), '$.features') IS DISTINCT FROM 'ARRAY'
            THEN 'bad_json'
        WHEN download_id IN (SELECT download_id FROM features WHERE NOT geometry_ok)
            THEN 'bad_geometry'
        WHEN download_id IN (SELECT download_id FROM features WHERE NOT value_ok) THEN 'bad_value'
    END AS reason
FROM named_files
WHERE ends_with(file_name, '.geojson')
