-- uses: polls
SELECT run_id, pos, entry ->> '$.basetime' AS basetime, entry ->> '$.validtime' AS validtime,
    unnest(coalesce(nullif(entry ->> '$.elements[*]', []), [NULL])) AS element
FROM (
    SELECT run_id, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT - 1 AS pos
    FROM (SELECT run_id, document -> '$[*]' AS entries FROM polls WHERE readable)
)
