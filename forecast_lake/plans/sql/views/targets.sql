-- uses: polls
SELECT DISTINCT run_id, fetched_at, root_url,
    entry ->> '$.basetime' AS basetime,
    entry ->> '$.validtime' AS validtime,
    element,
    basetime || '-' || validtime || '-' || element || '.geojson' AS file_name
FROM (
    SELECT *, unnest(entry ->> '$.elements[*]') AS element
    FROM (
        SELECT * EXCLUDE (document), unnest(document -> '$[*]') AS entry FROM polls WHERE readable
    )
)
WHERE element IN ('min_temp_point', 'max_temp_point')
    AND regexp_full_match((entry -> '$.basetime')::TEXT, '"[0-9]{14}"')
    AND regexp_full_match((entry -> '$.validtime')::TEXT, '"[0-9]{14}"')
