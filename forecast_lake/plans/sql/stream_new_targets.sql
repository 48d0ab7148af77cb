-- uses: targets
SELECT root_url, basetime, validtime, element,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS run_count
FROM targets
GROUP BY ALL
