-- Each document without the lines that over 2 % of its source's pages, and at least 5, contain.
WITH lines AS (
    SELECT *, trim(line, E' \t\n\r\f' || chr(11)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT *,
        count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS holders,
        count(DISTINCT doc_id) FILTER (bare <> '') OVER (PARTITION BY source) AS pages
    FROM lines
), marked AS (
    SELECT *, bare <> '' AND holders >= 5 AND holders / pages > 0.02 AS dropped FROM judged
)
SELECT doc_id,
    if(count(line) = 0, NULL,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS text,
    count(*) FILTER (dropped) AS n_lines_dropped
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
