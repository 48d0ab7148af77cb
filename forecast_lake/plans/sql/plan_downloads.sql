-- uses: targets
SELECT run_id, basetime, validtime, element,
    concat_ws('/', root_url, basetime, 'none', validtime, 'surf', element, 'data.geojson')
        || '?id=' || element AS url,
    file_name
FROM targets
