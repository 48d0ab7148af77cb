-- uses: polls, targets
WITH runs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY root_url ORDER BY run_id) AS previous_run_id
    FROM polls WHERE readable
), now AS (
    SELECT runs.*, basetime, validtime, element FROM runs JOIN targets USING (run_id)
), before AS (
    SELECT runs.*, basetime, validtime, element
    FROM runs JOIN targets ON targets.run_id = previous_run_id
)
SELECT run_id, basetime, validtime, element, 'added' AS change, previous_run_id
FROM (FROM now EXCEPT FROM before)
UNION ALL
SELECT run_id, basetime, validtime, element, 'withdrawn', previous_run_id
FROM (FROM before EXCEPT FROM now)
