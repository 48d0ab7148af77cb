-- uses: polls
WITH starts AS (
    SELECT root_url, fetched_at AS first_poll FROM polls
    QUALIFY (fetched_at <= INTERVAL 8 HOURS
        + lag(fetched_at) OVER (PARTITION BY root_url ORDER BY fetched_at)) IS NOT TRUE
)
SELECT polls.root_url, first_poll, max(fetched_at) AS last_poll,
    count(*) AS poll_count, count(*) FILTER (NOT readable) AS failed_polls
FROM polls ASOF JOIN starts ON polls.root_url = starts.root_url AND fetched_at >= first_poll
GROUP BY ALL
