SELECT download_id, pos,
    if(geometry_ok, try_cast(item ->> '$.geometry.coordinates[0]' AS DOUBLE), NULL) AS lon,
    if(geometry_ok, try_cast(item ->> '$.geometry.coordinates[1]' AS DOUBLE), NULL) AS lat,
    if(value_ok, try_cast(split_part(text, '.', 1) AS INT), NULL) AS value,
    geometry_ok, value_ok
FROM (
    SELECT *,
        coalesce(item ->> '$.properties.value', '') AS text,
        regexp_full_match(text, '(-?[0-9]{1,9}([.]0+)?)?') AS value_ok,
        coalesce(
            (item ->> '$.geometry.type') = 'Point'
            AND json_array_length(item, '$.geometry.coordinates') = 2
            AND json_type(item, '$.geometry.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(item, '$.geometry.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
            false) AS geometry_ok
    FROM (
        SELECT download_id, unnest(items) AS item, generate_subscripts(items, 1)::INT - 1 AS pos
        FROM (SELECT *, try_cast(body AS JSON) -> '$.features[*]' AS items FROM snapshot_files)
    )
)
